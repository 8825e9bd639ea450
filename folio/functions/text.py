"""Unicode normalisation helpers.

Spark SQL has no Unicode normalisation (NFC) or full case folding, so these two
small helpers run as Arrow-batched pandas UDFs; everything around them stays in
the JVM.
"""

from __future__ import annotations

import re
import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors may not have this package installed; shipping this module's
# functions by value lets its Arrow UDFs run on any worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = re.compile(r"\s+")


def _normalize_text(s):
    if s is None:
        return None
    folded = _SPACES.sub(" ", unicodedata.normalize("NFC", s).strip()).casefold()
    return folded or None


def _fold_trim(s):
    if s is None:
        return None
    folded = s.strip().casefold()
    return folded or None


def _map_distinct(values: pd.Series, fn) -> pd.Series:
    """Apply ``fn`` once per distinct value of the batch (NULLs stay NULL)."""
    codes, uniques = pd.factorize(values, use_na_sentinel=True)
    mapped = pd.Series([fn(u) for u in uniques], dtype=object)
    out = mapped.reindex(codes).reset_index(drop=True)
    out[codes < 0] = None
    return out


@F.pandas_udf(T.StringType())
def normalize_text(values: pd.Series) -> pd.Series:
    """NFC, trim, collapse inner white space to one space, full case folding.

    Empty results become NULL.
    """
    return _map_distinct(values, _normalize_text)


@F.pandas_udf(T.StringType())
def fold_trim(values: pd.Series) -> pd.Series:
    """Trim surrounding white space and apply full case folding; empty gives NULL."""
    return _map_distinct(values, _fold_trim)


def _genre_form(s):
    folded = unicodedata.normalize("NFC", s).casefold()
    kept = (c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in folded)
    return " ".join("".join(kept).split())


@F.pandas_udf(T.ArrayType(T.StringType()))
def genre_forms(lists: pd.Series) -> pd.Series:
    """For each genre of a list its form: letters, marks and digits, case folded, with single
    spaces for all else. NULL genres and empty forms give NULL."""
    known: dict = {None: None}

    def form(genre):
        if genre not in known:
            known[genre] = _genre_form(genre) or None
        return known[genre]

    return lists.map(lambda genres: [form(g) for g in genres], na_action="ignore")


_BREAKS = re.compile(r"[\W_]+")


def _split_words(s):
    folded = unicodedata.normalize("NFC", s).casefold()
    if folded.isascii():
        return [w for w in _BREAKS.split(folded) if w]
    return "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in folded).split()


@F.pandas_udf(T.ArrayType(T.StringType()))
def split_words(values: pd.Series) -> pd.Series:
    """The words of a text in order, repeats kept: runs of letters, marks and digits after NFC and
    full case folding. NULL has none."""
    return values.map(lambda s: [] if s is None else _split_words(s))
