"""Products viewed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.ids import key_text, short_key
from mercato.plans.snapshot import stored_sql

#: Products of a session that are paired in one piece; longer sessions are cut into several.
PIECE = 200


def _pairs_once(views: DataFrame, carried: list[str], piece: int) -> DataFrame:
    """(_a, _b, _shared) for every two products viewed in one session, _a the smaller, each a struct of ``carried``.

    ``views`` has distinct (session_id, product_id). A session of many
    products has the square of their number in pairs, so its products are dealt into pieces, and each
    piece meets all products of the session on its own: no task gets all pairs of a long session.
    """
    pieces = views.groupBy("session_id").agg(F.count("*").alias("_n")).where("_n > 1")
    pieces = pieces.select("session_id", F.ceil(F.col("_n") / piece).cast("int").alias("_pieces"))
    dealt = views.join(pieces, "session_id").select("session_id", "_pieces", F.struct(*carried).alias("_a"))
    left = dealt.select("session_id", F.pmod(F.xxhash64("_a.product_id"), "_pieces").cast("int").alias("_piece"), "_a")
    right = dealt.select("session_id", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece"), F.col("_a").alias("_b"))
    met = left.join(right, ["session_id", "_piece"]).where("_a.product_id < _b.product_id and (_a._active or _b._active)")
    return met.groupBy("_a", "_b").agg(F.count("*").alias("_shared"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    """(_of, _to, shared_sessions): each pair seen from either product, if the other may be recommended."""
    ways = F.array(F.struct(F.col("_a").alias("_of"), F.col("_b").alias("_to")), F.struct(F.col("_b").alias("_of"), F.col("_a").alias("_to")))
    return pairs.select(F.explode(ways).alias("_way"), F.col("_shared").alias("shared_sessions")).select("_way.*", "shared_sessions").where("_to._active")


def _marked(products: DataFrame, candidates: DataFrame) -> DataFrame:
    """``products`` with ``_active``: whether ``candidates`` (product_id) holds them."""
    held = candidates.select("product_id", F.lit(True).alias("_active"))
    return products.join(held, "product_id", "left").withColumn("_active", F.coalesce("_active", F.lit(False)))


def viewed_together(views: DataFrame, candidates: DataFrame, piece: int = PIECE) -> DataFrame:
    """(product_id, recommended_id, shared_sessions) for all different products viewed in one session.

    ``views`` has distinct (session_id, product_id); only ``candidates`` (product_id) are recommended.
    """
    pairs = _both_ways(_pairs_once(_marked(views, candidates), ["product_id", "_active"], piece))
    return pairs.select(F.col("_of.product_id"), F.col("_to.product_id").alias("recommended_id"), "shared_sessions")


def product_recommendations(views: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Per viewed product the ``n`` active products whose sessions overlap most with its own.

    ``views`` has session_id and product_id, ``products`` also is_active; ids are lower-cased. The score is the number of sessions that
    viewed both over those that viewed either. Ties go to the smaller id.

    Each two products are counted once for both, and carry their numbers of sessions along, so pairs need no further joins.
    """
    pairs = views.select("session_id", short_key("product_id").alias("product_id")).dropna().distinct()
    active = products.where("is_active").select(short_key("product_id").alias("product_id")).distinct()
    sizes = _marked(pairs.groupBy("product_id").agg(F.count("*").alias("_sessions")), active)
    scored = _both_ways(_pairs_once(pairs.join(sizes, "product_id"), ["product_id", "_active", "_sessions"], PIECE))
    score = F.col("shared_sessions") / (F.col("_of._sessions") + F.col("_to._sessions") - F.col("shared_sessions"))
    scored = scored.select(key_text("_of.product_id").alias("product_id"), key_text("_to.product_id").alias("recommended_id"),
                           "shared_sessions", score.alias("score"))
    best = Window.partitionBy("product_id").orderBy(F.col("score").desc(), "recommended_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("product_id", "rank", "recommended_id", "shared_sessions", "score")


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH v AS (SELECT DISTINCT lower(session_id) AS s, lower(product_id) AS p FROM ({stored_sql("product_views", "view_id", ("view_id",))})
           WHERE session_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM v GROUP BY p),
pairs AS (SELECT a.p AS a, b.p AS b, count(*) AS shared FROM v a JOIN v b ON a.s = b.s AND a.p <> b.p
          WHERE b.p IN (SELECT lower(product_id) FROM products WHERE is_active) GROUP BY ALL),
scored AS (SELECT a, b, shared, shared / (x.n + y.n - shared) AS score FROM pairs JOIN n x ON x.p = a JOIN n y ON y.p = b)
SELECT a AS product_id, CAST(row_number() OVER (PARTITION BY a ORDER BY score DESC, b) AS INTEGER) AS rank,
       b AS recommended_id, shared AS shared_sessions, score
FROM scored QUALIFY rank <= 5
"""
