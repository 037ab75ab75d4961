"""Text standardisation for enum-like labels.

Labels arrive with padding, tabs and mixed case.  Standardising strips
surrounding Unicode white space and then capitalises every letter that
starts the text or follows a non-letter, lower-casing the other letters:
``children's shoes`` becomes ``Children'S Shoes`` and ``4k`` becomes ``4K``.

Spark's ``initcap`` capitalises only after a space, so a marker and a
space are inserted after every non-letter, ``initcap`` runs, and the
inserted pairs are removed again.  Every step is a built-in expression
that runs inside whole-stage codegen.  Letters with a separate title
case (such as the digraph dz) take that form, as ``initcap`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A private-use character that never occurs in labels, followed by a space.
_MARK = " "


def strip_space(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_case(c) -> Column:
    """Strip, then capitalise each letter at the start or after a non-letter; lower-case the rest."""
    marked = F.regexp_replace(strip_space(c), r"(\P{L})", "$1" + _MARK)
    return F.replace(F.initcap(marked), F.lit(_MARK), F.lit(""))
