"""Render each conversation once from every participant's perspective.

In a participant's rendering their own turns are the assistant's and are
trained on; everybody else is a user with a name; system turns stay system
turns.  Results have one row per turn with its place in the dialogue, so a
conversation of any length is spread over many tasks; ``assemble`` joins them
to whole training texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.common import saved
from cinestat.llm.mixing import running_sums

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _without_marks(text: Column) -> Column:
    # Looking for a mark costs less than replacing, and few texts have one.
    mark = F.lit("<|")
    return F.when(F.contains(text, mark), F.replace(text, mark, F.lit("< |"))).otherwise(text)


def _on_one_line(name: Column) -> Column:
    """A name as a header shows it: backslash, line breaks and marks are escaped, so different names stay different."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("<|", "<\\|")):
        name = F.replace(name, F.lit(plain), F.lit(escaped))
    return name


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    system: str = "system",
) -> DataFrame:
    """conv_id, perspective, turn, role, name, start, segment, mask_start, mask_chars.

    ``segment`` is the turn as rendered for ``perspective``; it begins at
    character ``start`` (from 0) of that perspective's dialogue, which is all
    its segments in order.  The training mask covers ``mask_chars`` characters
    from ``mask_start`` of the dialogue: the words and the closing mark of the
    perspective's own turns, nothing of other turns (0 characters).

    A NULL speaker takes part as ``unknown``, a NULL text is empty, and NULL
    conversation ids form one conversation.  A conversation with system turns
    only has no participant and no rows.  Turns with equal numbers follow each
    other in a fixed order; repeated turns are all rendered.  Marks inside a
    text are broken up by a space after ``<``, and names are escaped, so
    neither can pose as another speaker.
    """
    said = turns.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
        _without_marks(F.coalesce(F.col(text), F.lit(""))).alias("said"),
    )
    # Two hashes stand for a turn while places are found; its words follow at the end.
    place = F.xxhash64(F.isnull("conv_id"), "conv_id", F.isnull("turn"), "turn", "speaker")
    said = said.withColumns({"turn_key": place, "text_key": F.xxhash64("said")})
    keys = ["turn_key", "text_key"]
    sizes = said.groupBy(*keys, "conv_id", "turn", "speaker", F.length("said").alias("chars")).agg(F.count("*").alias("copies"))
    sizes = saved(sizes, "dialogue-turns")

    people = sizes.where(F.col("speaker") != system).select(F.col("conv_id").alias("conv"), F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    role = F.when(F.col("speaker") == system, system).when(own, "assistant").otherwise("user")
    name = F.when(F.col("role") == "user", F.col("speaker"))
    head = F.concat(F.lit(OPEN), F.col("role"), F.coalesce(F.concat(F.lit(" name="), _on_one_line(F.col("name"))), F.lit("")), F.lit("\n"))

    def rendered(rows: DataFrame) -> DataFrame:
        length = (F.length("head") + F.col("chars") + len(CLOSE)).cast("long")
        return rows.withColumn("role", role).withColumn("name", name).withColumn("head", head).withColumn("length", length)

    seen = rendered(sizes.join(people, F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv"))
    # Headers are left out of the sort and made again afterwards.
    seen = seen.select(*sizes.columns, "perspective", (F.col("length") * F.col("copies")).alias("all_copies"))
    placed = saved(running_sums(seen, ["conv_id", "perspective", "turn", *keys], "all_copies"), "dialogue-places")
    begins = placed.groupBy(F.col("conv_id").alias("conv"), F.col("perspective").alias("person")).agg(F.min("before").alias("begin"))
    placed = placed.join(begins, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("perspective") == F.col("person")))
    placed = rendered(placed).withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    placed = placed.withColumn("start", F.col("before") - F.col("begin") + F.col("copy") * F.col("length"))

    words = said.groupBy(*keys).agg(F.first("said").alias("said"))
    return placed.join(words, keys).select(
        "conv_id",
        "perspective",
        "turn",
        "role",
        "name",
        "start",
        F.concat("head", "said", F.lit(CLOSE)).alias("segment"),
        (F.col("start") + F.length("head")).alias("mask_start"),
        F.when(F.col("role") == "assistant", F.col("chars") + len(CLOSE)).otherwise(0).alias("mask_chars"),
    )


def assemble(segments: DataFrame) -> DataFrame:
    """Whole dialogues: conv_id, perspective, text and its trained spans.

    A span is (start, end) in characters of the text.  For conversations
    whose text fits one row.
    """
    ordered = F.array_sort(F.collect_list(F.struct("start", "segment", "mask_start", "mask_chars")))
    trained = F.filter("turns", lambda x: x["mask_chars"] > 0)
    span = F.transform(trained, lambda x: F.struct(x["mask_start"].alias("start"), (x["mask_start"] + x["mask_chars"]).alias("end")))
    return segments.groupBy("conv_id", "perspective").agg(ordered.alias("turns")).select(
        "conv_id", "perspective", F.array_join(F.transform("turns", lambda x: x["segment"]), "").alias("text"), span.alias("spans")
    )
