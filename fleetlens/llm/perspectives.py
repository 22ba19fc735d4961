"""Chat formatting: one training example for each participant of a conversation.

In each example one speaker is the assistant, whose turns are trained on, and all others are
named users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.batches import read

# Speakers that set the scene and take no part: their turns keep their role in every example.
CONTEXT_SPEAKERS = ("system",)
START, END = "<|im_start|>", "<|im_end|>\n"


def quoted(text: Column) -> Column:
    """The text with a backslash in every turn mark, so that no words can open or close a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", r"<\\|$1\\|>")


def rotate_perspectives(turns: DataFrame, context: Sequence[str] = CONTEXT_SPEAKERS) -> DataFrame:
    """The whole dialogue as each participant's training example.

    ``turns`` has conv_id, turn, role (the speaker's name) and text.  Returns conv_id,
    speaker, n_turns, n_trained, text and trained: the spans of ``text`` (start, end; code
    points from 0, end exclusive) that the loss covers, which are the speaker's words with
    their end mark.

    Turns are ordered by number, speaker and text, those without a number first; repeated
    turns stay.  A null speaker is called "unknown", a null text is empty.  Rows without a
    conv_id form one conversation.  A conversation of context speakers only has no
    participant and gives no row.  Turn marks inside names and texts are quoted (see
    ``quoted``), and line ends in names become spaces.  An example is one row, so a whole
    dialogue must fit in one, whatever its number of turns.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("name"),
                        quoted(F.coalesce("text", F.lit(""))).alias("words"))
    scene = F.col("name").isin(*context)
    shown = F.regexp_replace(quoted(F.col("name")), r"[\r\n]", " ")
    said = said.withColumn("role", F.when(scene, shown).otherwise(F.concat(F.lit("user name="), shown)))
    piece = lambda role, words: F.concat(F.lit(START), role, F.lit("\n"), words, F.lit(END))
    # Where each turn begins if nobody is the assistant.  Each earlier turn of the speaker's
    # own moves it by the same difference, so no dialogue has to be measured once a speaker.
    order = Window.partitionBy("conv_id").orderBy("turn", "name", "words")
    before = F.coalesce(F.sum(F.length(piece(F.col("role"), F.col("words"))).cast("long"))
                        .over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = F.row_number().over(Window.partitionBy("conv_id", "name").orderBy("turn", "words")) - 1
    head = len(START) + len("assistant\n")
    start = before + own * (len("assistant") - F.length("role")) + head
    placed = said.withColumn("start", start).withColumn("end", F.col("start") + F.length("words") + len(END))
    whole = placed.groupBy("conv_id").agg(
        F.collect_set(F.when(~scene, F.col("name"))).alias("speakers"),
        F.sort_array(F.collect_list(F.struct("turn", "name", "words", "start", "end", "role"))).alias("turns"))
    sides = whole.select("conv_id", F.explode("speakers").alias("speaker"), "turns")
    is_own = lambda t: t["name"] == F.col("speaker")
    text = F.array_join(F.transform("turns", lambda t: piece(F.when(is_own(t), "assistant").otherwise(t["role"]), t["words"])), "")
    trained = F.transform(F.filter("turns", is_own), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return sides.select("conv_id", "speaker", F.size("turns").alias("n_turns"), F.size(trained).alias("n_trained"),
                        text.alias("text"), trained.alias("trained"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation of the folder from the side of each of its participants."""
    return rotate_perspectives(read(spark, data_dir, "conversations"))
