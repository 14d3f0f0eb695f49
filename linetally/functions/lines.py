"""Column expressions for raw lines and the paths of the files they came from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"
CR = "\r"


def file_name(path: Column) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def is_visible(path: Column) -> Column:
    """True for files a folder reader takes: names not starting '.' or '_'."""
    name = file_name(path)
    return ~(name.startswith(".") | name.startswith("_"))


def day_of_path(path: Column) -> Column:
    """The date of a ``dt=YYYY-MM-DD`` folder in the path, else NULL."""
    raw = F.regexp_extract(path, r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.when(raw != "", F.try_to_date(raw, "yyyy-MM-dd"))


def drop_trailing_cr(line: Column) -> Column:
    """The line less one trailing carriage return, if it has one."""
    return F.when(line.endswith(CR), F.left(line, F.char_length(line) - 1)).otherwise(line)


def drop_leading_bom(line: Column, byte_offset: Column) -> Column:
    """Drop a byte-order mark that starts a file (a line at offset 0)."""
    has_bom = (byte_offset == 0) & line.startswith(BOM)
    return F.when(has_bom, F.substr(line, F.lit(2))).otherwise(line)
