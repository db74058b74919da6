"""Credentials in texts, told from examples by how many owners share them; built-in functions only.

Patterns find the spans of assigned passwords, access keys, long hexadecimal strings and tokens
with a vendor's prefix. The digest of each secret is then counted over the whole corpus by
distinct repositories and owners: a value that many owners publish, or several owners in many
repositories, is a copied example; one that stays with an owner looks live, in however many of
their repositories. Only digests leave the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.common import stored, table

#: Kind, pattern, the pattern's group that is the secret, and the least length of that group.
#: Hex and access keys are whole runs, so their least length is part of the pattern.
BASE_KINDS = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
]
#: Prefixes that vendors publish for their tokens; these spans count only while they look live.
VENDOR_KIND = (
    "vendor",
    r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|rk_live_|AIza|eyJ)[A-Za-z0-9_.-]{16,}",
    0,
    20,
)
KINDS = [*BASE_KINDS, VENDOR_KIND]
#: A value that at least so many owners hold is a copied example.
COPIED_OWNERS = 5
#: So is one that more than one owner holds, in at least so many repositories together.
COPIED_REPOS = 20

LIVE_MASK, EXAMPLE_MASK = "[SECRET]", "[EXAMPLE-KEY]"


def _spans(text: Column, order: int, pattern: str, group: int, least: int) -> Column:
    """All matches of one kind as structs (start, end, order, digest), in code points.

    Splitting and extracting walk over the same matches, so the lengths of the parts between
    and of the matches give each one's place.
    """
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"),
    )
    kind = "array<struct<start:int,end:int,order:int,digest:string,size:int>>"

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        end = start + F.length(m["whole"])
        span = F.struct(
            start.alias("start"), end.alias("end"), F.lit(order).alias("order"),
            F.sha2(F.encode(m["secret"], "UTF-8"), 256).alias("digest"), F.length(m["secret"]).alias("size"),
        )
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).cast(kind).alias("found"))

    walked = F.aggregate(
        F.filter(matches, lambda m: m["whole"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found")),
        step,
        lambda state: F.filter(state["found"], lambda s: s["size"] >= least),
    )
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(kind))


def all_spans(text: Column) -> Column:
    """The spans of every kind in ``text``, ordered by start and then by kind."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans(text, n, p, g, least) for n, (_, p, g, least) in enumerate(KINDS)]))


def owner_counts(found: DataFrame) -> DataFrame:
    """For each secret's ``digest``, in how many ``repos`` and with how many ``owners`` it occurs.

    ``found`` has ``repo``, ``owner`` and ``spans``. Each level combines before it shuffles.
    """
    each = found.select("repo", "owner", F.explode("spans.digest").alias("digest")).distinct()
    by_owner = each.groupBy("digest", "owner").agg(F.count("*").alias("repos"))
    return by_owner.groupBy("digest").agg(F.sum("repos").alias("repos"), F.count("*").alias("owners"))


def _judged(found: DataFrame, key: str) -> DataFrame:
    """``key`` and ``copied``, the digests in its spans that are copied examples."""
    spread = (F.col("owners") > 1) & (F.col("repos") >= COPIED_REPOS)
    examples = owner_counts(found).where((F.col("owners") >= COPIED_OWNERS) | spread)
    # The second key makes both sides shuffle for the join, which lets Spark split a hot secret.
    tail = F.substring("digest", 33, 32).alias("tail")
    each = found.select(key, F.explode("spans.digest").alias("digest")).distinct()
    return (
        each.select(key, "digest", tail)
        .join(examples.select("digest", tail), ["digest", "tail"])
        .groupBy(key)
        .agg(F.collect_set("digest").alias("copied"))
    )


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id", owner_col: str = "source"
) -> DataFrame:
    """The secrets of every document, one row for each input row.

    Columns: ``id_col``; ``n_assign``, ``n_access`` and ``n_hex`` count the base kinds' spans;
    ``base_sha256`` digests those spans and ``spans`` lists them with the live vendor tokens, as
    ``kind:start:end`` in code points, comma-joined by start, then kind; ``n_live`` and
    ``n_examples`` tell how the corpus judges them. Null texts are empty; null repositories or
    owners count as one each.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(repo_col).alias("repo"), F.col(owner_col).alias("owner"),
        all_spans(F.col(text_col)).alias("spans"), F.monotonically_increasing_id().alias("row"),
    )
    found = stored(rows, "secrets")
    hits = found.where(F.size("spans") > 0)
    judged = hits.join(_judged(hits, "row"), "row", "left").withColumn("copied", F.coalesce("copied", F.array().cast("array<string>")))
    vendor = len(BASE_KINDS)
    live = lambda s: ~F.array_contains(F.col("copied"), s["digest"])
    kept = judged.withColumn("spans", F.filter("spans", lambda s: (s["order"] < vendor) | live(s)))
    plain = found.where(F.size("spans") == 0).withColumn("copied", F.array().cast("array<string>"))
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["order"]), s["start"], s["end"])), ","
    )
    count = lambda n: F.size(F.filter("spans", lambda s: s["order"] == n)).cast("long")
    return kept.select(*plain.columns).union(plain).select(
        F.col("id").alias(id_col),
        *[count(n).alias(f"n_{kind[0]}") for n, kind in enumerate(BASE_KINDS)],
        F.sha2(listed(F.filter("spans", lambda s: s["order"] < vendor)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", live)).alias("n_live"),
        F.size(F.filter("spans", lambda s: ~live(s))).alias("n_examples"),
    )


def mask_secrets(docs: DataFrame, text_col: str = "text", repo_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """``docs`` with every span replaced: live secrets by ``[SECRET]``, examples by ``[EXAMPLE-KEY]``.

    All rows and columns stay; texts without a span pass without a shuffle and null stays null.
    """
    rows = docs.select(F.struct("*").alias("row"), all_spans(F.col(text_col)).alias("spans"))
    key = F.sha2(F.encode(F.col(f"row.{text_col}"), "UTF-8"), 256).alias("key")
    hits = rows.where(F.size("spans") > 0).select("row", "spans", key)
    found = stored(hits.select("key", F.col(f"row.{repo_col}").alias("repo"), F.col(f"row.{owner_col}").alias("owner"), "spans"), "secrets")
    judged = hits.join(_judged(found, "key"), "key", "left")
    text = F.col(f"row.{text_col}")

    def step(state: Column, s: Column) -> Column:
        mask = F.when(F.coalesce(F.array_contains("copied", s["digest"]), F.lit(False)), EXAMPLE_MASK).otherwise(LIVE_MASK)
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], before, mask)).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    masked = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    changed = judged.select(F.col("row").withField(f"`{text_col}`", masked).alias("row"))
    return rows.where(F.size("spans") == 0).select("row").union(changed).select("row.*")


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; a document counts as a repository and its source as the owner."""
    return find_secrets(table(spark, folder, "documents"))
