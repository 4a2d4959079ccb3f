"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A private-use character that marks inserted word breaks; it does not occur in text.
_MARK = "\ue000"
_SEPARATOR = r"([^\p{L}\p{Nd}])"


def trim_spaces(c: Column) -> Column:
    """Drop leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """Upper-case the first character of every run of letters and digits and lower-case the rest.

    Words break at any character that is not a letter or digit, so ``o'neil`` gives
    ``O'Neil`` and ``r&d`` gives ``R&D``; plain ``initcap`` breaks only at spaces.
    A marker and a space are put after every separator so that ``initcap`` sees a
    word start there, then removed: three built-ins, all inside generated code.
    """
    marked = F.regexp_replace(c, _SEPARATOR, "$1" + _MARK + " ")
    return F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))
