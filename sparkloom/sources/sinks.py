"""Writers for job outputs: delimited part files and formatted text lines.

Writers are the only place jobs touch storage. They write part files in
parallel (one per partition) unless a fixed file count is part of the
output's meaning, and by default refuse to replace an existing output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Tab-separated (by default) part files with no header and no quoting.

    Values are written as they are, spaces, ``#`` and empty strings included.
    Inside a value a backslash, the separator, a line feed and a carriage
    return are written as ``\\\\``, ``\\t`` (a backslash and the separator if
    that isn't a tab), ``\\n`` and ``\\r``. NULL is written as nothing.
    """
    def safe(name: str) -> Column:
        value = F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
        for raw, shown in (("\\", "\\\\"), (sep, "\\t" if sep == "\t" else "\\" + sep), ("\n", "\\n"), ("\r", "\\r")):
            value = F.replace(value, F.lit(raw), F.lit(shown))
        return value

    df.select(F.concat_ws(sep, *[safe(c) for c in df.columns]).alias("value")).write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, line: Column, mode: str = "errorifexists",
                sort_by: list | None = None, single_file: bool = False) -> None:
    """Write one formatted text line per row.

    ``sort_by`` keeps a global order across part files (a range-partitioned
    sort); ``single_file`` is for small, bounded results such as top-k reports.
    """
    out = df
    if sort_by:
        out = out.orderBy(*sort_by)
    out = out.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def pair_line(*cols: str) -> Column:
    """``(a,b)`` formatting of a key and a value."""
    return F.format_string("(%s,%s)", *[F.col(c).cast("string") for c in cols])


def joined_line(sep: str, *cols: str) -> Column:
    """Fields joined by a separator; NULL fields are written as empty."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
