"""Fill-in-the-middle examples: cut texts in three and let the middle come last.

A model that learns from such texts can fill gaps.  The cuts fall between units,
by default code points; a pattern makes them words, lines or whatever it matches.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Steps of one lane that a step on the lane above passes over.
STRIDE = 16
#: Hundredths of texts that stay as they are, and of the others that begin with their end.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


class SkipList:
    """Units of a text in order, found by rank without walking along all of them.

    The lowest lane has a step for each unit; each lane above passes over
    ``STRIDE`` steps of the one below.  A step carries its width in units and in
    code points.
    """

    def __init__(self, widths: np.ndarray):
        self.length = len(widths)
        self.lanes = [(np.ones(len(widths), dtype=np.int64), widths)]
        while len(self.lanes[-1][0]) > STRIDE:
            starts = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(width, starts) for width in self.lanes[-1]))

    def code_points_before(self, rank: int) -> int:
        """Code points before the unit number ``rank``, counted from 0; the length of the text after the last one."""
        units = points = place = 0
        for unit_widths, point_widths in reversed(self.lanes):
            place *= STRIDE
            while place < len(unit_widths) and units + unit_widths[place] <= rank:
                units += int(unit_widths[place])
                points += int(point_widths[place])
                place += 1
        return points


def unit_widths(text: str, unit: re.Pattern | None = None) -> np.ndarray:
    """Code points of each unit of a text.

    A unit begins where the pattern matches and lasts until the next one; the first
    takes in what comes before it.  Without a match, the text is one unit.
    """
    if unit is None or not text:
        return np.ones(len(text), dtype=np.int64)
    starts = [match.start() for match in unit.finditer(text)]
    return np.diff([0, *starts[1:], len(text)])


def _cutter(unit: str | None):
    pattern = re.compile(unit) if unit else None

    @F.pandas_udf("units long, prefix_chars long, middle_chars long")
    def cut(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *draws in zip(texts, first, second):
            units = SkipList(unit_widths(text, pattern))
            start, end = (units.code_points_before(rank) for rank in sorted(draw % (units.length + 1) for draw in draws))
            rows.append((units.length, start, end - start))
        return pd.DataFrame(rows, columns=["units", "prefix_chars", "middle_chars"])

    return cut


def fill_in_middle(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1, unit: str | None = None
) -> DataFrame:
    """Rearrange whole texts so that their middle comes last.

    Returns one row per input row: ``document`` (the row as it was), ``units``,
    ``form``, ``prefix_chars`` and ``middle_chars`` (code points) and ``output``:

    * ``psm``: prefix, suffix, middle, each after its mark;
    * ``spm``: suffix, prefix, middle, likewise;
    * ``plain``: the text unchanged; the two lengths are NULL.

    The cuts and the form follow from ``seed`` and the id alone, so a rerun gives the
    same rows, and rows with equal ids and texts the same output.  A NULL text counts
    as empty.  Empty texts and those that hold a mark stay plain.
    """
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = F.transform(F.sequence(F.lit(1), F.lit(25), F.lit(8)), lambda start: F.conv(F.substr(code, start, F.lit(8)), 16, 10).cast("long"))
    rows = documents.select(
        F.struct("*").alias("document"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), draws.alias("draws")
    )
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (F.col("draws")[2] % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    rows = rows.select("document", "text", form.alias("form"), _cutter(unit)("text", F.col("draws")[0], F.col("draws")[1]).alias("cut"))

    start, length = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix, middle = F.substr("text", F.lit(1), start), F.substr("text", start + 1, length)
    suffix = F.substr("text", start + length + 1)
    prefix, suffix = F.concat(F.lit(PREFIX), prefix), F.concat(F.lit(SUFFIX), suffix)
    middle = F.concat(F.lit(MIDDLE), middle)
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    cuts = [F.when(F.col("form") != "plain", F.col(f"cut.{name}")).alias(name) for name in ("prefix_chars", "middle_chars")]
    return rows.select("document", "cut.units", "form", *cuts, output.alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    prefix_first = F.regexp_replace(output, f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)$", "$1$3$2")
    suffix_first = F.regexp_replace(output, f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)$", "$2$3$1")
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def document_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, lengths and hashes of the fill-in-the-middle example made from each document."""
    rows = fill_in_middle(read_table(spark, data_dir, "documents"))
    return rows.select(
        "document.doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
