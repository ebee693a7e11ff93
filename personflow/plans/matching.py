"""Finding the people that both feeds describe, though they share no ids.

Names match with up to two typing errors. To find such names without comparing
all, a name is cut into one piece more than the errors allowed: one piece is then
whole in the other name, at most shifted by the errors before it. All pieces of a
name have the same length, which names of nearly the same length share, so few
places have to be searched. Only names that share such a piece and fit in age are
compared letter by letter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personflow.functions import completed_years
from personflow.operators.normalize import as_date_column
from personflow.plans.upkeep import ANONYMOUS_ID

MAX_EDITS = 2
# Letters of the longer name for each error.
LETTERS_PER_EDIT = 10


def _compared_name(name: Column, left_out: list[str]) -> Column:
    """The words of a name in lower case, without titles and suffixes, joined
    by single spaces; white space of any kind parts words."""
    words = F.split(F.lower(name), r"(?U)\s+")
    return F.array_join(F.filter(words, lambda word: (word != "") & ~word.isin(*left_out)), " ")


def _allowed(length: Column) -> Column:
    return F.least(F.floor(length / LETTERS_PER_EDIT), F.lit(MAX_EDITS)).cast("int")


def _with_pieces(names: DataFrame, name: str, searched: bool) -> DataFrame:
    """The ``names`` with the hash of each ``piece`` they are cut into; or, if
    ``searched``, of each text inside them that may be a piece of a similar name.

    For some number of errors, the pieces are equally long: the first begins the
    name, the last ends it, and the others follow the first."""
    places = []
    for edits in range(MAX_EDITS + 1):
        for which in range(edits + 1):
            inner = 0 < which < edits
            # At most so many errors as pieces lie before an inner piece and shift it, the others behind it.
            room = edits - which if inner else edits
            for shift in range(-which, which + 1) if inner and searched else [0]:
                places.append(f"struct({edits} AS edits, {which} AS which, {shift} AS shift, {room} AS room)")
    placed = names.selectExpr("*", f"length({name}) AS length", f"inline(array({', '.join(places)}))")
    length, edits, which, shift, room = (F.col(column) for column in ("length", "edits", "which", "shift", "room"))
    if searched:
        # The lengths of names to be found here. The longer of both names decides how many errors are allowed.
        shortest = F.greatest(length - shift - room, F.when(_allowed(length) < edits, edits * LETTERS_PER_EDIT))
        longest = F.least(length - shift + room, F.when(edits < MAX_EDITS, (edits + 1) * LETTERS_PER_EDIT - 1))
        placed = placed.where((_allowed(length) <= edits) & (shortest <= longest))
    else:
        shortest = longest = length
        placed = placed.where((_allowed(length) <= edits) & (_allowed(length + edits) >= edits))
    sizes = F.sequence(*(F.floor(end / (edits + 1)).cast("int") for end in (shortest, longest)))
    size = F.col("size")
    start = F.when(which == edits, length - size).otherwise(which * size + shift)
    piece = F.xxhash64(edits, which, F.substring(name, start + 1, size))
    return placed.select("*", F.explode(sizes).alias("size")).select(*names.columns, piece.alias("piece"))


def match_people(
    cms: DataFrame, analytics: DataFrame, name_words: DataFrame, *, as_of: Column | dt.date | str | None = None
) -> DataFrame:
    """Pairs of a CMS id and an analytics id with records of similar name and
    fitting age, and the fewest ``edits`` between their names.

    Edits are single letters put in, left out or replaced: at most two, and one
    for every ten letters of the longer name. The analytics age is the age by
    the CMS birthday or one less. Titles and suffixes of ``name_words`` do not
    count. Records without id, name or birthday match nothing, nor does the id
    0 of anonymous visitors. Equal names are compared once, however many
    people bear them."""
    # A dictionary of forms of address, a few dozen words.
    left_out = [row[0] for row in name_words.where("kind IN ('title', 'suffix')").select(F.lower("word")).distinct().collect()]
    people = {
        "cms": cms.where("birthDay IS NOT NULL").select(
            F.col("id").alias("cms_id"),
            _compared_name(F.concat("firstName", F.lit(" "), "lastName"), left_out).alias("cms_name"),
            completed_years(F.col("birthDay"), as_date_column(as_of)).alias("age"),
        ),
        "analytics": analytics.select(
            F.col("id").alias("analytics_id"), _compared_name(F.col("fullName"), left_out).alias("analytics_name"), "age"
        ),
    }
    for feed, rows in people.items():
        people[feed] = rows.where((F.col(f"{feed}_id") != ANONYMOUS_ID) & (F.col(f"{feed}_name") != "")).distinct()
    cms_names = people["cms"].select("cms_name", "age").distinct()
    analytics_names = people["analytics"].select("analytics_name", "age").distinct()
    filed = _with_pieces(cms_names, "cms_name", searched=False)
    filed = filed.select("*", F.explode(F.array(F.col("age"), F.col("age") - 1)).alias("fitting_age"))
    sought = _with_pieces(analytics_names.withColumnRenamed("age", "fitting_age"), "analytics_name", searched=True)
    longer = F.greatest(F.length("cms_name"), F.length("analytics_name"))
    similar = (
        filed.join(sought, ["fitting_age", "piece"])
        .withColumn("edits", F.levenshtein("cms_name", "analytics_name", MAX_EDITS))
        .where(F.col("edits").between(0, _allowed(longer)))
        .select("cms_name", "age", "analytics_name", "fitting_age", "edits")
        .distinct()
    )
    # The names and ages that each analytics id matches, each once.
    matched = (
        similar.join(people["analytics"].withColumnRenamed("age", "fitting_age"), ["analytics_name", "fitting_age"])
        .groupBy("analytics_id", "cms_name", "age")
        .agg(F.min("edits").alias("edits"))
    )
    # Common names make far more pairs than people. Only a CMS id with several names or ages can
    # form a pair twice, so all other pairs are left where the join makes them.
    cms_people = people["cms"].withColumn("several", F.count("*").over(Window.partitionBy("cms_id")) > 1)
    pair = ["cms_id", "analytics_id"]
    once = matched.join(cms_people.where("NOT several"), ["cms_name", "age"]).select(*pair, "edits")
    repeated = matched.join(cms_people.where("several"), ["cms_name", "age"])
    return once.unionByName(repeated.groupBy(*pair).agg(F.min("edits").alias("edits")))
