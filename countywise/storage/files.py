"""Minimal file operations for table storage on any file system that Spark supports."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that lack the session's default file system."""
        return self._fs.makeQualified(self._handle).toString()

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self._spark, self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def modified(self) -> int:
        """Return the last modification time in milliseconds since the Unix epoch."""
        return self._fs.getFileStatus(self._handle).getModificationTime()

    def names(self) -> list[str]:
        """List sorted entry names; empty if the folder is missing. Names must have no commas."""
        if not self.exists():
            return []
        apache = self._spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(self._handle))
        # Serialize the listing as '{path,path}' to fetch it in one JVM call, not one per entry.
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return sorted(filter(None, listing.replace(f"{self.uri}/", "").split(",")))

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def make_folder(self) -> None:
        self._fs.mkdirs(self._handle)

    def move_to(self, target: "Location") -> None:
        """Move this file or folder within the same file system. Fails if ``target`` exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._handle.getParent())
        if not self._fs.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this folder. Use only on folders created by the current process."""
        self._fs.delete(self._handle, True)

    def make_temporary_folder(self) -> None:
        """Create this folder and register it for deletion when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._fs.deleteOnExit(self._handle)
