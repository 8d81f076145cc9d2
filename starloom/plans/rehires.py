"""People who left and came back under a new employee id.

Someone who left and someone hired later can be one person if birth date and
name agree. The pair with the fewest days between is taken first, and nobody
leaves or returns twice. That order gives the same pairs as matching brackets:
with exits as opening and hires as closing brackets in order of time, every
hire closes the latest exit still open. The depth of a bracket is a running
total, and a pair are neighbours at one depth, so sorting finds all pairs at
once, however many namesakes share a birth date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import nfc
from starloom.operators.keys import rank_globally, running_total

SAME_PERSON = ["birth_date", "words"]
#: A hire comes before the exits of its day, as an exit must precede the hire it is paired with.
TIME = ["day", "is_exit", "tie"]


def _events(people: DataFrame) -> DataFrame:
    """A hire, and an exit if there is one, for each person with a name and a birth date."""
    words = F.array_sort(F.filter(F.split(nfc(F.lower("name")), "[ ,]"), lambda w: w != ""))
    hire = F.struct(F.col("hire_date").alias("day"), F.lit(0).alias("is_exit"), F.col("emp_id").alias("tie"))
    leave = F.struct(F.col("termination_date").alias("day"), F.lit(1).alias("is_exit"), (-F.col("emp_id")).alias("tie"))
    events = F.when(F.col("termination_date") >= F.col("hire_date"), F.array(hire, leave)).otherwise(F.array(hire))
    return (
        people.filter("name is not null and birth_date is not null and hire_date is not null")
        .select("emp_id", "birth_date", F.array_join(words, " ").alias("words"), F.inline(events))
    )


def _chain_starts(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``first_id``, the leaver at the start of their chain; each step doubles the distance looked back."""
    chains = pairs.withColumn("first_id", F.col("leaver_id")).checkpoint()
    while True:
        earlier = chains.select(F.col("rehired_id").alias("first_id"), F.col("first_id").alias("_earlier"))
        stepped = chains.join(earlier, "first_id", "left").checkpoint()
        if stepped.filter("_earlier is not null").isEmpty():
            return chains
        chains = stepped.withColumn("first_id", F.coalesce("_earlier", "first_id")).drop("_earlier")


def rehired_pairs(people: DataFrame) -> DataFrame:
    """Leavers with the id they came back under, the days between, and the first id of their career.

    ``people`` has one row per ``emp_id`` with ``name``, ``birth_date``,
    ``hire_date`` and ``termination_date``. Names agree if they have the same
    words in any order. A missing name or date matches nobody; a termination
    before the hire is no exit.
    """
    opened = running_total(_events(people), [*SAME_PERSON, *TIME], F.when(F.col("is_exit") == 1, 1).otherwise(-1), "depth")
    levels = opened.withColumn("depth", F.col("depth") + 1 - F.col("is_exit"))  # a hire has the depth of the exit it closes
    ranked = rank_globally(levels, [*SAME_PERSON, "depth", *TIME], "rank")
    exits = ranked.filter("is_exit = 1").select(
        *SAME_PERSON, "depth", (F.col("rank") + 1).alias("rank"), F.col("emp_id").alias("leaver_id"), F.col("day").alias("left_on")
    )
    hires = ranked.filter("is_exit = 0").select(*SAME_PERSON, "depth", "rank", F.col("emp_id").alias("rehired_id"), "day")
    pairs = exits.join(hires, ["rank", "depth", *SAME_PERSON])
    found = _chain_starts(pairs.select("leaver_id", "rehired_id", F.date_diff("day", "left_on").alias("gap_days")))
    return found.select("leaver_id", "rehired_id", "gap_days", "first_id")
