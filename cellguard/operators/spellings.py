"""Words that occur with different accents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellguard.functions import text as T

#: A longest run of letters and nonspacing marks that holds a letter.
WORD = r"\p{Mn}*\p{L}[\p{L}\p{Mn}]*"
#: Letters that signal broken encoding.
BROKEN = "[ÀÂÃÈËÌÏÒÙ]"


def accent_spellings(cells: DataFrame) -> DataFrame:
    """``word, spelling, cells, suggestion`` for each word that is spelled with different accents.

    ``cells`` is the table of distinct values with their counts ``n``; a cell counts once per
    spelling.  The suggestion is the only spelling with accents, however rare it is, as writers leave
    accents out far more often than they add them; it is null if there are several.
    """
    words = F.array_distinct(F.regexp_extract_all(F.upper("value"), F.lit(WORD), F.lit(0)))
    spellings = (cells.select("n", F.explode(words).alias("spelling")).filter(~F.col("spelling").rlike(BROKEN))
                 .groupBy("spelling").agg(F.sum("n").alias("cells")))
    of_word = Window.partitionBy("word")
    accented = F.when(F.col("spelling") != F.col("word"), F.col("spelling"))
    return (spellings.withColumn("word", T.fold_accents("spelling"))
            .withColumns({"spellings": F.count("*").over(of_word), "accented": F.count(accented).over(of_word),
                          "only": F.max(accented).over(of_word)})
            .filter("spellings > 1")
            .select("word", "spelling", "cells", F.when(F.col("accented") == 1, F.col("only")).alias("suggestion")))
