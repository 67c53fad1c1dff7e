"""Readers that parse raw payloads, stored records and messages into typed rows."""
