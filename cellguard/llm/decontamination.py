"""Find passages of test items in training documents with a positional inverted index.

The index holds one posting per document word that some item uses: the word, the
document and the word's position.  An item is searched for in windows of consecutive
words.  For each window the postings of its rarest words give the places where an occurrence
could start; they are intersected with those of the next rarest words, shifted by the distance
of the two, and only what is left is compared with the postings of all other words.  An
alignment of an item with a document is

* a ``phrase`` match if a whole window stands there word by word;
* a ``near`` match if no window does, but one has at least ``near_words`` of its words in
  place, as in an edited copy.

With ``e`` words of a window changed, two of its ``e + 2`` rarest words are still in place, so
pairs of these find every match.

Everything is a DataFrame expression.  The index is written once, in the order of the
documents, so indexing shuffles nothing while Spark can broadcast the items' vocabulary.

Odd input: a null text has no words; an item without words is never found; null ids are ids
like others; rows with the same id and different texts are told apart, items with the same id
count as one; repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellguard.session import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = ""  # the posting behind a document's last word; no word is empty


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def item_words(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """One row per word of each different item: ``item, length, position, term``."""
    return (items.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version")).alias("item"),
                         words_of(F.col(text_column)).alias("words")).distinct()
            .select("item", F.size("words").alias("length"), F.posexplode("words").alias("position", "term")))


def index_documents(docs: DataFrame, terms: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Postings ``doc, position, term`` of the given terms, and one behind the end of each document."""
    texts = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version")).alias("doc"),
                        F.concat(words_of(F.col(text_column)), F.array(F.lit(END))).alias("words"))
    wanted = terms.select("term").union(docs.sparkSession.range(1).select(F.lit(END).alias("term"))).distinct()
    return materialize(texts.select("doc", F.posexplode("words").alias("position", "term"))
                       .join(wanted, "term", "left_semi"), "postings")


def _rare_pairs(postings: DataFrame, words: DataFrame, window: int, near_words: int) -> DataFrame:
    """Places and terms of pairs of each window's rarest words, of those that the documents hold."""
    frequency = postings.groupBy("term").agg(F.count("*").alias("df"))
    ahead = Window.partitionBy("item").orderBy("position").rowsBetween(0, window - 1)
    known = F.array_sort(F.collect_list(F.when(F.col("df") > 0, F.struct("df", "position", "term"))).over(ahead))
    rarest = F.slice("known", 1, window - near_words + 2)
    return (words.join(frequency, "term", "left")
            .withColumn("known", known)
            .filter((F.col("position") <= F.greatest(F.col("length") - window, F.lit(0)))
                    & (F.size("known") >= F.least(F.col("length"), F.lit(near_words))))
            .select("item", F.col("length"), F.explode(rarest).alias("first"), rarest.alias("others"))
            .select("item", "length", "first", F.explode("others").alias("second"))
            .filter((F.col("first") < F.col("second")) | (F.col("length") == 1))
            .select("item", F.col("first.term").alias("term"), F.col("first.position").alias("place"),
                    F.col("second.term").alias("term_2"), F.col("second.position").alias("place_2"))
            .distinct())


def find_matches(postings: DataFrame, words: DataFrame, window: int = 10, near_words: int = 9) -> DataFrame:
    """Words of documents that stand as in an item: ``doc, position, item, kind``.

    Of a phrase match these are the words inside whole windows, of a near match all words in
    place.
    """
    pairs = materialize(_rare_pairs(postings, words, window, near_words), "rare-pairs")
    starts = postings.join(pairs, "term").select(
        "doc", "item", (F.col("position") - F.col("place")).alias("shift"), F.col("term_2").alias("term"),
        (F.col("position") - F.col("place") + F.col("place_2")).alias("position"))
    seconds = postings.join(pairs.select(F.col("term_2").alias("term")).distinct(), "term", "left_semi")
    aligned = materialize(starts.join(seconds, ["doc", "term", "position"]).select("doc", "item", "shift").distinct(),
                          "alignments")
    expected = aligned.join(words, "item").select(
        "doc", "item", "shift", "length", F.col("position").alias("place"), "term",
        (F.col("position") + F.col("shift")).alias("position"))
    present = postings.join(aligned.select("doc").distinct(), "doc", "left_semi").distinct()
    alignment = Window.partitionBy("doc", "item", "shift")
    ahead = alignment.orderBy("place").rangeBetween(0, window - 1)
    needed = F.least(F.col("length"), F.lit(window))
    return (expected.join(present, ["doc", "term", "position"])
            .withColumn("run", F.col("place") - F.row_number().over(alignment.orderBy("place")))
            .withColumn("in_phrase", F.count("*").over(Window.partitionBy("doc", "item", "shift", "run")) >= needed)
            .withColumn("in_window", F.count("*").over(ahead))
            .withColumn("phrase", F.max("in_phrase").over(alignment))
            .withColumn("near", F.max("in_window").over(alignment) >= F.least(F.col("length"), F.lit(near_words)))
            .filter(F.col("in_phrase") | (~F.col("phrase") & F.col("near")))
            .select("doc", "position", "item", F.when(F.col("phrase"), "phrase").otherwise("near").alias("kind")))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, near_words: int = 9, id_column: str = "doc_id",
                  text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document: ``id, n_words, n_hit, items, near_items``.

    ``n_hit`` counts words inside phrase matches, ``items`` lists the ids of items with one,
    ``near_items`` those of items that only have near matches.  Both lists are sorted as text.
    """
    words = materialize(item_words(items, item_column, item_text_column), "item-words")
    postings = index_documents(docs, words, id_column, text_column)
    matches = find_matches(postings.filter(F.col("term") != END), words, window, near_words)
    ids = lambda kind: F.collect_set(F.when(F.col("kind") == kind, F.coalesce(F.col("item.id").cast("string"), F.lit(""))))
    found = matches.groupBy("doc").agg(
        F.count_distinct(F.when(F.col("kind") == "phrase", F.col("position"))).alias("n_hit"),
        ids("phrase").alias("items"), ids("near").alias("near_items"))
    none = F.array().cast("array<string>")
    return (postings.filter(F.col("term") == END).join(found, "doc", "left")
            .select(F.col("doc.id").alias("id"), F.col("position").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.array_sort("items"), none).alias("items"),
                    F.coalesce(F.array_sort(F.array_except("near_items", "items")), none).alias("near_items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no whole window of any item, with their columns."""
    id_column = options.get("id_column", "doc_id")
    found = (contamination(docs, items, **options).filter("n_hit > 0")
             .select(F.col("id").alias("__contaminated")).distinct())
    return docs.join(found, F.col(id_column).eqNullSafe(F.col("__contaminated")), "left_anti")
