"""SQL-text normalisation as built-in expressions (JVM regexes, inside codegen).

Literals become '?', white space collapses to one space, a final ';' goes,
and the text is lower-cased.  ``relaywatch.functions.udfs.normalise_sql``
is the same rule in Python, for batch-wise user functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relaywatch.functions.text import WHITE_SPACE_CLASS

QUOTED_LITERAL = r"'[^']*'"
BARE_NUMBER = r"(?<![\p{L}\p{N}_])[0-9]+(?![\p{L}\p{N}_])"


def normalise_sql(text: Column) -> Column:
    s = F.regexp_replace(text, QUOTED_LITERAL, "?")
    s = F.regexp_replace(s, BARE_NUMBER, "?")
    s = F.regexp_replace(s, WHITE_SPACE_CLASS + "+", " ")
    s = F.regexp_replace(s, r"^ +| +\z", "")
    s = F.regexp_replace(s, r";\z", "")
    s = F.regexp_replace(s, r" +\z", "")
    return F.lower(s)
