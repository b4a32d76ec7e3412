r"""Secrets in documents, told apart by how widely they are owned.

Patterns find candidates; a corpus-wide count of the repositories and owners
behind each value then separates examples that many people copy from
credentials that only one or two owners have. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.staging import Workspace

# The kinds of span in the order in which they are listed: pattern, group with
# the value, and least length of the value. A match that is too short is dropped.
PATTERNS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Long strings of letters with digits among them: secrets only if few own them.
LOOSE = {"owned": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}", 0, 20)}

# Parts of a loose match that are words, numbers, both joined, or measures such as 800x600.
PLAIN_PART = (r"(?<![A-Za-z0-9])(?:(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]*|[0-9]+(?:[A-Z]?[a-z]+|[A-Z]+)?|[0-9]+x[0-9]+)"
              r"(?![A-Za-z0-9])")
# Where letters and digits meet, or a capital follows a small letter without beginning a word.
SWITCH = r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z](?![a-z]{2}))"


def _looks_random(value: Column) -> Column:
    """Whether enough of ``value`` is a mix of characters, unlike the words of a path or a hyphenated term."""
    rest = F.regexp_replace(F.regexp_replace(value, PLAIN_PART, ""), "[+/_-]", "")
    switches = F.regexp_count(rest, F.lit(SWITCH))
    return (((F.length(rest) >= 16) | (2 * F.length(rest) >= F.length(value)))
            & (switches >= 4) & (7 * switches >= F.length(rest)))


def _matches(text: Column, pattern: str, group: int) -> Column:
    """The gap before each match, the match and its value, in the order of the text."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    rows = F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("size"), values.alias("value"))
    # The last gap follows the last match.
    return F.when(text.rlike(pattern), F.filter(rows, lambda r: r["size"].isNotNull()))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", copied_owners: int = 3,
                 workspace: Workspace | None = None) -> tuple[DataFrame, DataFrame]:
    """All documents, and the secret spans found in them.

    The first table has ``row`` (a key of this run) and ``doc_id`` for every
    document. The second has one line per span: row, doc_id, kind, start, end
    (code points, end exclusive), value, owners and repositories that have
    the value, and ``widely_copied``, true from ``copied_owners`` owners. A
    span of kind ``owned`` is kept only if it looks random, is not widely
    copied and does not lie in another span.

    Null texts have no spans. A null owner or repository counts as one of its
    own. Rows that repeat an id are searched each on its own.
    """
    store = workspace or Workspace(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = PATTERNS | LOOSE
    scanned = store.write(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        *(_matches(text, p, group).alias(kind) for kind, (p, group, _) in kinds.items())), "scanned")

    place = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    found = None
    for kind, (_, _, least) in kinds.items():
        part = (scanned.where(F.col(kind).isNotNull())
                .select("row", "doc_id", "repository", "owner", F.lit(kind).alias("kind"),
                        F.lit(least).alias("least"), F.posexplode(kind).alias("i", "m")))
        found = part if found is None else found.unionByName(part)
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(place)
    found = (found.withColumn("end", end).withColumn("start", F.col("end") - F.col("m.size"))
             .withColumn("value", F.col("m.value")).where(F.length("value") >= F.col("least")).drop("i", "m", "least")
             .where((F.col("kind") != "owned") | _looks_random(F.col("value"))))

    # Two counts one after the other, so that a value in a third of all documents is summed before it moves.
    owned = (found.groupBy(F.sha2("value", 256).alias("value_hash"), "owner", "repository").agg(F.lit(1).alias("one"))
             .groupBy("value_hash", "owner").agg(F.count("one").alias("n"))
             .groupBy("value_hash").agg(F.count("owner").alias("owners"), F.sum("n").alias("repositories")))
    found = (found.withColumn("value_hash", F.sha2("value", 256)).join(owned, "value_hash").drop("value_hash")
             .withColumn("widely_copied", F.col("owners") >= copied_owners))
    earlier = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    covered = F.coalesce(F.max(F.when(F.col("kind") != "owned", F.col("end"))).over(earlier), F.lit(0))
    # A loose match may begin before the span that it repeats, as in a word joined to its value.
    later = Window.partitionBy("row").orderBy("end").rangeBetween(0, Window.unboundedFollowing)
    ahead = F.min(F.when(F.col("kind") != "owned", F.col("start"))).over(later)
    spans = (found.withColumn("covered", (covered >= F.col("end")) | F.coalesce(ahead <= F.col("start"), F.lit(False)))
             .where("kind <> 'owned' or not (widely_copied or covered)")
             .select("row", "doc_id", "kind", "start", "end", "value", "owners", "repositories", "widely_copied"))
    return scanned.select("row", "doc_id"), spans


def list_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Per document, the array ``spans`` of (start, place of the kind, end, kind, widely_copied) in that order."""
    order = F.create_map(*(x for i, k in enumerate([*PATTERNS, *LOOSE]) for x in (F.lit(k), F.lit(i))))
    listed = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        F.col("start"), order[F.col("kind")].alias("place"), F.col("end"), F.col("kind"),
        F.col("widely_copied")))).alias("spans"))
    return rows.join(listed, "row", "left").withColumn("spans", F.coalesce("spans", F.expr(
        "cast(array() as array<struct<start: bigint, place: int, end: bigint, kind: string, "
        "widely_copied: boolean>>)")))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each stretch that ``spans`` (sorted by start) cover replaced by ``mark``."""
    nothing = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("end"))

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["end"] + 1).cast("int"), (span["start"] - done["end"]).cast("int"))
        fresh = span["start"] >= done["end"]
        return F.struct(F.when(fresh, F.concat(done["text"], gap, F.lit(mark))).otherwise(done["text"]).alias("text"),
                        F.greatest(done["end"], span["end"]).alias("end"))

    return F.aggregate(spans, nothing, cut, lambda done: F.concat(
        done["text"], F.substring(text, (done["end"] + 1).cast("int"), F.length(text))))
