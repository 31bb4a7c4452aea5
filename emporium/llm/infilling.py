"""Fill-in-the-middle training texts.

A text is cut at two random ranks into prefix, middle and suffix, and written
with the middle last, so that a model learns to fill gaps. The ranks count
units: code points, or what a pattern matches, such as words, which are then
never cut apart. An indexable skip list over the units finds the code point at
which a unit of a given rank begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKER = "<[PSM]>"
#: Per cent of the texts left as they are, and of the others those with the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20
#: Units or links that a link of the next higher lane spans.
SPAN = 32


@dataclass(frozen=True)
class SkipList:
    """The units of a text under express lanes.

    Each link of a lane carries its width in units and in code points. The
    lowest lane's links span ``SPAN`` units, those of every other lane ``SPAN``
    links of the lane below. The units themselves are read from the text.
    """

    text: str
    unit: regex.Pattern | None
    lanes: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def over(cls, text: str, unit: regex.Pattern | None = None) -> SkipList:
        """Index ``text`` by the matches of ``unit``; code points that it leaves out are units of their own."""
        if unit is None:
            borders = np.r_[0 : len(text) : SPAN, len(text)]
            widths, lengths = np.diff(borders), np.diff(borders)
        else:
            ends = [0]
            count = 0
            for count, end in enumerate(_unit_ends(text, unit, 0), 1):
                if count % SPAN == 0 or end == len(text):
                    ends.append(end)
            lengths = np.diff(ends)
            widths = np.full(len(lengths), SPAN)
            if count % SPAN:
                widths[-1] = count % SPAN
        lanes = [(widths, lengths)]
        while len(widths) > SPAN:
            starts = np.arange(0, len(widths), SPAN)
            widths, lengths = np.add.reduceat(widths, starts), np.add.reduceat(lengths, starts)
            lanes.append((widths, lengths))
        return cls(text, unit, lanes)

    def __len__(self) -> int:
        """Number of units."""
        return int(self.lanes[-1][0].sum())

    def position(self, rank: int) -> int:
        """The code point at which the unit of this rank begins; for the number of units, the text's end."""
        link = units = points = 0
        for widths, lengths in reversed(self.lanes):
            link *= SPAN
            while link < len(widths) and units + widths[link] <= rank:
                units += int(widths[link])
                points += int(lengths[link])
                link += 1
        if self.unit is None:
            return points + rank - units
        for _, end in zip(range(rank - units), _unit_ends(self.text, self.unit, points)):
            points = end
        return points


def _unit_ends(text: str, unit: regex.Pattern, start: int) -> Iterator[int]:
    """Ends of the units from the unit border ``start`` on."""
    while start < len(text):
        found = unit.match(text, start)
        start = found.end() if found and found.end() > start else start + 1
        yield start


def cuts(text: Column, first: Column, second: Column, unit: str | None = None) -> Column:
    """``n_units`` of each text, and the code points ``low`` and ``high`` at which two random ranks begin.

    Each draw, a whole number from 0 on, gives a rank from 0 to the number of units.
    """

    @F.pandas_udf("n_units long, low long, high long")
    def find(texts: pd.Series, ones: pd.Series, others: pd.Series) -> pd.DataFrame:
        pattern = unit and regex.compile(unit)
        rows = []
        for text, one, other in zip(texts, ones, others):
            units = SkipList.over(text, pattern)
            n = len(units)
            low, high = sorted((one % (n + 1), other % (n + 1)))
            rows.append((n, units.position(low), units.position(high)))
        return pd.DataFrame(rows, columns=["n_units", "low", "high"], dtype="int64")

    return find(text, first, second)


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str | None = None) -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain`` for a text left as it is: a share of all texts, empty
    ones, and those that hold a marker. Plain texts have null for both lengths.
    All choices follow from ``seed`` and ``doc_id`` alone. Null counts as the
    empty text, a null id as the empty one; repeated rows come out alike.
    Columns of the new names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    first, second, leave, order = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike(_MARKER) | (leave % 100 >= 100 - PLAIN)
    form = F.when(plain, "plain").when(order % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    cut = docs.withColumn("output", cuts(text, first, second, unit))
    low, high = (F.col(f"output.{name}").cast("int") for name in ("low", "high"))
    prefix, middle = F.substring(text, F.lit(1), low), F.substring(text, low + 1, high - low)
    suffix = F.substring(text, high + 1, F.length(text))
    return cut.withColumns(
        {
            "n_units": F.col("output.n_units"),
            "form": form,
            "prefix_chars": F.when(~plain, F.col("output.low")),
            "middle_chars": F.when(~plain, F.col("output.high") - F.col("output.low")),
            "output": F.when(plain, text)
            .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
            .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)),
        }
    )


def restore(output: Column | str, form: Column | str) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, _MARKER)
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))
