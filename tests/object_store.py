"""A fake object store backed by local disk, with flat keys, no real directories and copy-then-delete moves."""

import shutil
import sys
from pathlib import Path
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSystemHandler, FileType, PyFileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_object_store(folder: Path) -> PyFileSystem:
    """Create a fake object store with one file per object in ``folder``, so that all tasks see the same objects."""
    folder.mkdir()
    return PyFileSystem(_FakeObjectStoreHandler(folder))


class _FakeObjectStoreHandler(FileSystemHandler):
    copy_file = delete_file = delete_dir_contents = delete_root_dir_contents = None
    open_append_stream = open_input_stream = None

    def __init__(self, folder):
        self.folder = folder

    def get_type_name(self):
        return "objects"

    def normalize_path(self, path):
        return path

    def get_file_info(self, paths):
        return [self._info(path) for path in paths]

    def get_file_info_selector(self, selector):
        depth = selector.base_dir.count("/") + 2
        return self.get_file_info(
            {
                "/".join(key.split("/")[:depth])
                for key in self._keys_below(selector.base_dir)
            }
        )

    def create_dir(self, path, recursive):
        """No-op: directories are only key prefixes."""

    def delete_dir(self, path):
        for key in self._keys_below(path):
            self._object(key).unlink()

    def move(self, source, target):
        shutil.copyfile(self._object(source), self._object(target))
        self._object(source).unlink()

    def open_input_file(self, path):
        return pa.BufferReader(self._object(path).read_bytes())

    def open_output_stream(self, path, metadata):
        return pa.OSFile(str(self._object(path)), "wb")

    def _object(self, key):
        return self.folder / quote(key, safe="")

    def _keys_below(self, path):
        return [
            key
            for file in self.folder.iterdir()
            if (key := unquote(file.name)).startswith(f"{path}/")
        ]

    def _info(self, path):
        if self._object(path).exists():
            file_stat = self._object(path).stat()
            return FileInfo(
                path,
                FileType.File,
                mtime_ns=file_stat.st_mtime_ns,
                size=file_stat.st_size,
            )
        return FileInfo(
            path, FileType.Directory if self._keys_below(path) else FileType.NotFound
        )
