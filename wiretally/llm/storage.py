"""Byte-level file access from tasks, for formats that Spark has no reader or writer for."""

import re
from urllib.parse import quote

from pyarrow import fs

_QUALIFIED_PATH_PATTERN = re.compile(r"([\w+.-]+):(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3"}


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a scheme-qualified Spark path."""
    scheme, authority, path = _QUALIFIED_PATH_PATTERN.fullmatch(uri).groups("")
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")
