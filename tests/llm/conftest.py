import pytest


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    """Return the sample corpus path, preferring the variant with more nulls and duplicates."""
    return str(samples / ("odd" if (samples / "odd").exists() else "sf0.01"))
