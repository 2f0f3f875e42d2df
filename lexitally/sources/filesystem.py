"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark names its output files ``part-<task>-<job id>[-.]c<file counter>.<extension>``.
PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)(?:\.|$)"

_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_COPY_BUFFER_BYTES = 1 << 20


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileStore:
    """Wrapper around the Hadoop FileSystem API, using the session's configuration.

    An instance only deletes folders that it created through ``new_folder`` or ``create_folder``.
    """

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def matches_anything(self, pattern: str) -> bool:
        """Return whether any file or folder matches a glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return bool(fs.globStatus(hadoop_path))

    def full_path(self, path: str) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._resolve(path)[1].toString()

    def parent(self, path: str) -> str:
        """Return the parent folder of a path."""
        return self._resolve(path)[1].getParent().toString()

    def path_from_root(self, path: str) -> str:
        """Return the absolute path, without the scheme or authority."""
        return self._resolve(path)[1].toUri().getPath()

    def uri(self, path: str) -> str:
        """Return the percent-encoded URI, as it appears in Spark's file metadata."""
        return self._path_class(self.full_path(path)).toUri().toString()

    def is_local(self, path: str) -> bool:
        """Return whether a path is on the local file system."""
        return _is_local(self._resolve(path)[0])

    def count_entries(self, folder: str, pattern: str) -> int:
        """Count the entries in a folder that match a glob pattern."""
        return len(self._matching(folder, pattern))

    def file_names(self, folder: str, pattern: str = "*") -> list[str]:
        """List the names of files directly in a folder that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._matching(folder, pattern)
            if status.isFile()
        ]

    def folder_names(self, folder: str, pattern: str = "*") -> list[str]:
        """List the names of subfolders that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._matching(folder, pattern)
            if status.isDirectory()
        ]

    def ensure_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create folder {path}")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder and return its path."""
        return self.create_folder(f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def create_folder(self, path: str) -> str:
        """Create a folder, raising ``FileExistsError`` if the path already exists."""
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")
        self.ensure_folder(path)
        self._own_folders.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a folder if this instance created it; ignore any other path."""
        if path in self._own_folders:
            self._own_folders.remove(path)
            fs, hadoop_path = self._resolve(path)
            fs.delete(hadoop_path, True)

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary folder that is deleted when the application exits."""
        path = self.new_folder(parent, prefix)
        fs, hadoop_path = self._resolve(path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def scratch_folder(self, parent: str, prefix: str = "_scratch") -> Iterator[str]:
        """Yield a temporary folder that is deleted when the block exits, even on error."""
        path = self.new_folder(parent, prefix)
        try:
            yield path
        finally:
            self.discard(path)

    def read_small_file(self, path: str) -> str:
        """Read an entire key, pointer or other control file into a string."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_first_line(self, path: str) -> str:
        """Read only the first line of a text file."""
        fs, hadoop_path = self._resolve(path)
        with closing(self._hadoop.util.LineReader(fs.open(hadoop_path))) as reader:
            line = self._hadoop.io.Text()
            reader.readLine(line)
            return line.toString()

    def latest_change(self, folder: str, pattern: str) -> int:
        """Return the latest modification time of the matching entries in epoch milliseconds, or 0 if none match."""
        return max(
            (
                status.getModificationTime()
                for status in self._matching(folder, pattern)
            ),
            default=0,
        )

    def write_small_file(
        self,
        path: str,
        content: str | bytes,
        *,
        replace: bool = True,
        private: bool = False,
        modified_at: int | None = None,
    ) -> None:
        """Write a control file via a temporary file and a rename, so readers never see a partial write."""
        with self.scratch_folder(self.parent(path)) as staging_dir:
            fs, temp_path = self._resolve(f"{staging_dir}/draft")
            with closing(fs.create(temp_path)) as stream:
                if private:
                    fs.setPermission(
                        temp_path, self._hadoop.fs.permission.FsPermission("600")
                    )
                stream.write(content.encode() if isinstance(content, str) else content)
            if modified_at is not None:
                fs.setTimes(temp_path, modified_at, -1)
            self._rename(temp_path, path, replace)

    def move_folder(self, folder: str, target: str) -> None:
        """Move a staging folder to a path that does not exist yet, atomically if the file system supports it."""
        fs, target_path = self._resolve(target)
        self.ensure_folder(self.parent(target))
        if fs.exists(target_path) or not fs.rename(
            self._resolve(folder)[1], target_path
        ):
            raise OSError(f"cannot move {folder} to {target}")

    def copy_file(self, path: str, target: str) -> None:
        """Copy a file by streaming it through a small buffer."""
        self._hadoop.fs.FileUtil.copy(
            *self._resolve(path), *self._resolve(target), False, self._conf
        )

    def move_parts(self, folder: str, target: str, prefix: str) -> None:
        """Move the part files from a staging folder into ``target``, prepending ``prefix`` to their names."""
        self.ensure_folder(target)
        fs, target_path = self._resolve(target)
        for status in self._matching(folder, "part-*"):
            part = status.getPath()
            if not fs.rename(
                part, self._path_class(target_path, prefix + part.getName())
            ):
                raise OSError(f"cannot move {part.toString()} to {target}")

    def join_parts(self, folder: str, path: str, *, start: str = "") -> None:
        """Concatenate the ``start`` text and a staging folder's part files into one file that replaces ``path``.

        HDFS concatenates files by relinking their blocks, so no data moves. File systems without concat support
        fall back to a buffered copy. The existing file is kept until the new one is complete.
        """
        fs, merged_path = self._resolve(f"{folder}/joined")
        parts = [
            status.getPath()
            for status in self._matching(folder, "part-*")
            if status.getLen() > 0
        ]
        parts.sort(
            key=lambda part: [
                int(number)
                for number in re.match(PART_FILE_PATTERN, part.getName()).groups()
            ]
        )
        if start:
            parts.insert(0, self._resolve(f"{folder}/start")[1])
            with closing(fs.create(parts[0])) as output:
                output.write(start.encode())
        if len(parts) == 1:
            merged_path = parts[0]
        elif parts and self._can_concat(fs, parts[0]):
            fs.create(merged_path).close()
            fs.concat(merged_path, self._java_array(self._path_class, parts))
        else:
            self._copy_into(fs, parts, merged_path)
        self.ensure_folder(self.parent(path))
        self._rename(merged_path, path, replace=True)

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the file system and qualified path. Local paths use the raw file system to avoid checksum files."""
        hadoop_path = self._path_class(path)
        fs = hadoop_path.getFileSystem(self._conf)
        if _is_local(fs):
            fs = self._hadoop.fs.FileSystem.getLocal(self._conf).getRaw()
        return fs, fs.makeQualified(hadoop_path)

    def _matching(self, folder: str, pattern: str) -> JavaObject | list:
        fs, hadoop_path = self._resolve(folder)
        return (
            fs.listStatus(hadoop_path, self._hadoop.fs.GlobFilter(pattern))
            if fs.exists(hadoop_path)
            else []
        )

    def _rename(self, source: JavaObject, path: str, replace: bool) -> None:
        """Rename a file. This is atomic on HDFS and local disks, but not on object stores."""
        fs, target = self._resolve(path)
        if fs.isDirectory(target):
            raise IsADirectoryError(f"{path} is a folder")
        if replace and self._is_plain_local_file(fs, target):
            if not fs.rename(source, target):
                raise OSError(f"cannot replace {path}")
            return
        modes = self._hadoop.fs.Options.Rename
        context = self._hadoop.fs.FileContext.getFileContext(target.toUri(), self._conf)
        context.rename(
            source,
            target,
            self._java_array(modes, [modes.OVERWRITE if replace else modes.NONE]),
        )

    def _is_plain_local_file(self, fs: JavaObject, target: JavaObject) -> bool:
        """Return whether the path is local and has no checksum sidecar file.

        A checksum left by another tool must be replaced together with the file.
        """
        return _is_local(fs) and not self.exists(
            f"{target.getParent().toString()}/.{target.getName()}.crc"
        )

    @staticmethod
    def _can_concat(fs: JavaObject, part: JavaObject) -> bool:
        return (
            fs.hasPathCapability(part, _CONCAT_CAPABILITY)
            and not fs.getFileStatus(part).isEncrypted()
        )

    def _copy_into(
        self, fs: JavaObject, parts: list[JavaObject], target: JavaObject
    ) -> None:
        with closing(fs.create(target)) as output:
            for part in parts:
                with closing(fs.open(part)) as source:
                    self._hadoop.io.IOUtils.copyBytes(
                        source, output, _COPY_BUFFER_BYTES
                    )

    def _java_array(
        self, java_class: JavaObject, items: list[JavaObject]
    ) -> JavaObject:
        array = self._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array


def _is_local(fs: JavaObject) -> bool:
    return fs.getUri().getScheme() == "file"
