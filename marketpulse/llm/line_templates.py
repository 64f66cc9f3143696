"""Removal of lines that follow a template recurring across documents.

Lines go down a tree of fixed depth: first by their number of words, then
by their leading words.  What follows is parted into a few stretches, and a
template leaves one of them open, besides every word with a digit.  Lines
that agree in all the rest follow the same template, such as notices with a
name, a date or a count that changes.  Only the first document with a
recurring template keeps its lines.  Where many words agree, the second
document already repeats the first; where few do, lines may agree by chance,
and only a template found in more documents is boilerplate.

All of it is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.batches import saved

LINE_END = "\n"


def template_keys(line: Column, leading_words: int, stretches: int, min_words: int, telling_words: int) -> Column:
    """One key for each template the line follows; lines of fewer than ``min_words`` words have one key of all their words.

    Keys are odd where the template fixes ``telling_words`` words or more; words with digits do not count.
    """
    plain = F.when(line.rlike("[0-9]"), F.regexp_replace(line, "[^ \t]*[0-9][^ \t]*", "0")).otherwise(line)

    def keys(words: Column) -> Column:
        count = F.size(words)
        length = F.ceil((count - leading_words) / stretches).cast("int")
        leading = F.slice(words, 1, leading_words)
        slices = [F.slice(words, 1 + leading_words + i * length, length) for i in range(stretches)]
        parts = F.array(*(F.hash(s) for s in slices), *(F.size(F.array_remove(s, "0")) for s in [*slices, leading]))

        def from_parts(parts: Column) -> Column:
            def key(open_at: int) -> Column:
                fixed = [i for i in range(stretches) if i != open_at]
                told = sum((parts[stretches + i] for i in fixed), parts[2 * stretches])
                name = F.xxhash64(count, leading, F.lit(open_at), *(parts[i] for i in fixed))
                return F.shiftleft(name, 1).bitwiseOR((told >= telling_words).cast("long"))

            return F.array(*(key(open_at) for open_at in range(stretches)))

        templates = F.transform(F.array(parts), from_parts)[0]
        whole = F.array(F.shiftleft(F.xxhash64(words), 1))
        return F.when(count >= min_words, templates).when(F.array_join(words, "") != "", whole).otherwise(F.array().cast("array<long>"))

    return F.transform(F.array(F.split(F.trim(plain), "[ \t]+")), keys)[0]


def without_recurring_lines(
    docs: DataFrame, *, min_documents: int = 5, min_words: int = 4, telling_words: int = 10, leading_words: int = 2,
    stretches: int = 4, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Drop lines whose template recurs in other documents, but for the first document.

    Two documents are enough for templates that fix ``telling_words`` words or
    more (without digits); others must recur in ``min_documents`` documents.
    Lines of fewer than ``min_words`` words must agree in all of them.

    Returns the input's columns with the shortened text, plus ``n_lines`` and
    ``n_dropped_lines`` (int); input columns of those names are replaced.  The
    first document is the one with the smallest id.  Lines without
    a word always stay.  Texts that lose no line stay as they
    are, a null text stays null, rows without an id stay whole, and rows that
    repeat an id and text are treated alike.
    """
    docs = docs.drop("n_lines", "n_dropped_lines")
    lines = F.split(text_column, LINE_END)
    keyed = saved(
        docs.where(F.col(id_column).isNotNull()).select(
            F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"),
            F.transform(lines, lambda line: template_keys(line, leading_words, stretches, min_words, telling_words)).alias("keys"),
        ),
        "line-keys",
    )
    enough = F.when(F.col("key").bitwiseAND(F.lit(1)) == 1, 2).otherwise(min_documents)
    recurring = saved(
        keyed.select("id", F.explode(F.array_distinct(F.flatten("keys"))).alias("key"))
        .groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.min("id").alias("first"))
        .where(F.col("documents") >= enough).select("key", "first"),
        "line-templates",
    )
    places = keyed.select("id", "version", F.posexplode("keys").alias("line", "some")).select("id", "version", "line", F.explode("some").alias("key"))
    # Recurring templates grow with the corpus, so they are never sent whole to every executor.
    dropped = (
        places.join(recurring.hint("merge"), "key").where("id != first")
        .groupBy("id", "version").agg(F.collect_set("line").alias("dropped"))
    )
    # Texts are split before the join, so that lines are looked up in an array that exists once.
    others = F.struct(*(c for c in docs.columns if c != text_column)).alias("others")
    rows = docs.select(others, F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), lines.alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    text = F.when(F.col("lines").isNotNull(), F.array_join(F.transform(left, lambda i: F.get("lines", i)), LINE_END))
    return rows.join(dropped, ["id", "version"], "left").select(
        *((text if c == text_column else F.col("others")[c]).alias(c) for c in docs.columns),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped_lines"),
    )
