"""Preference pairs for training: one shared prompt, two masked completions.

The turns that the chosen and the rejected conversation have in common, from
the first on, are rendered once as the prompt. What follows in each is its
completion, with the character spans to train on: the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which no turn marker can be mistaken for one of the template."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")


def _in_template(turns: Column) -> Column:
    """The turns as ``role``, ``header`` and ``rendered``."""
    header = lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"))
    return F.transform(turns, lambda t: F.struct(
        t["role"].alias("role"), header(t).alias("header"),
        F.concat(header(t), t["text"], F.lit(f"{END}\n")).alias("rendered")))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: t["rendered"]), "")


def _trained_spans(turns: Column) -> Column:
    """Start and end of what the assistant says in the rendered turns, end marker included."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(s: Column, t: Column) -> Column:
        end = (s["at"] + F.length(t["rendered"])).cast("int")
        span = F.struct((s["at"] + F.length(t["header"])).cast("int").alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(t["role"] == "assistant", F.array_append(s["spans"], span))
                        .otherwise(s["spans"]).alias("spans"))
    return F.aggregate(turns, state, step, lambda s: s["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from turns given as ``pair_id``, ``chosen`` (boolean), ``turn``, ``role``, ``text``.

    Columns: ``pair_id``, ``shared_turns``, ``prompt``, ``chosen``,
    ``rejected``, and ``chosen_spans`` and ``rejected_spans``, character spans
    of the completions that count for the loss. Everything else is masked.

    Repeated turns count once; turns with equal numbers go by role and text. A
    null role is rendered as ``user``, a null text as empty. Rows without a
    pair, side or turn number belong to no conversation. A side without turns
    or with none of its own has an empty completion. Other columns are ignored.
    """
    # Only the plain turns are shuffled; the template is put around them afterwards.
    turn = F.struct("turn", _plain(F.coalesce("role", F.lit("user"))).alias("role"), _plain(F.col("text")).alias("text"))
    side = lambda wanted: F.array_sort(F.collect_set(F.when(F.col("chosen") == wanted, turn)))
    pairs = (turns.where("pair_id is not null and chosen is not null and turn is not null")
             .groupBy("pair_id").agg(side(True).alias("good"), side(False).alias("bad"))
             .select("pair_id", _in_template(F.col("good")).alias("good"), _in_template(F.col("bad")).alias("bad")))
    same = F.zip_with("good", "bad", lambda a, b: F.coalesce(a["rendered"] == b["rendered"], F.lit(False)))
    first_other = F.array_position(same, False).cast("int")
    shared = F.when(first_other == 0, F.size("good")).otherwise(first_other - 1)
    rest = lambda turns: F.slice(turns, F.col("shared_turns") + 1, F.greatest(F.size(turns), F.lit(1)))
    return (pairs.withColumn("shared_turns", shared)
            .select("pair_id", "shared_turns",
                    F.when(F.col("shared_turns") > 0, _rendered(F.slice("good", F.lit(1), F.col("shared_turns"))))
                    .otherwise("").alias("prompt"),
                    rest(F.col("good")).alias("good"), rest(F.col("bad")).alias("bad"))
            .select("pair_id", "shared_turns", "prompt",
                    _rendered(F.col("good")).alias("chosen"), _rendered(F.col("bad")).alias("rejected"),
                    _trained_spans(F.col("good")).alias("chosen_spans"),
                    _trained_spans(F.col("bad")).alias("rejected_spans")))
