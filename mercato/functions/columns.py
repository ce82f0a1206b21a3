"""Column rules of the shop: fingerprints, preference documents, stock codes,
pricing bands, order charges, activity times and category documents.

All are built-in column expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.plans.snapshot import ORDER_MUTABLE, current_sql, stored_sql

# ------------------------------------------------------------------ fingerprints


def hash_column(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Lower-case hex SHA-256 of the column's UTF-8 text. Unsalted: a fingerprint,
    not safe password storage."""
    return df.withColumn(out or f"{col}_sha256", F.sha2(F.col(col), 256))


# ------------------------------------------------------------- preference documents

PREFERENCE_TEXT = ("language", "currency", "theme")
PREFERENCE_FLAGS = ("email_notifications",)
MARKETING_FLAGS = ("promotions", "newsletters", "product_updates")


def _typed(v: Column, path: str, kind: str, dtype: str) -> Column:
    """The value at ``path`` when it has JSON type ``kind``; NULL otherwise (no coercion)."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == F.lit(kind), F.try_variant_get(v, path, dtype))


def user_preferences(users: DataFrame, col: str = "preferences") -> DataFrame:
    """The preferences document as typed columns, one row per user.

    A value is kept only when its JSON type matches: ``"true"`` as text is not
    a boolean. Invalid documents, missing keys and JSON nulls give NULL.
    """
    v = F.try_parse_json(F.col(col))
    cols = [F.col("user_id")]
    cols += [_typed(v, f"$.{k}", "STRING", "string").alias(k) for k in PREFERENCE_TEXT]
    cols += [_typed(v, f"$.{k}", "BOOLEAN", "boolean").alias(k) for k in PREFERENCE_FLAGS]
    cols += [_typed(v, f"$.marketing.{k}", "BOOLEAN", "boolean").alias(k) for k in MARKETING_FLAGS]
    return users.select(*cols)


def preferences_to_json(prefs: DataFrame) -> DataFrame:
    """Typed preference columns back to one document; NULLs written as JSON null."""
    doc = F.struct(*[F.col(k) for k in PREFERENCE_TEXT + PREFERENCE_FLAGS],
                   F.struct(*[F.col(k) for k in MARKETING_FLAGS]).alias("marketing"))
    return prefs.select("user_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("preferences"))


# --------------------------------------------------------------------- stock codes


def sku_prefix(category_name: Column) -> Column:
    """Upper-cased first characters of the first two words; ``&`` is a word."""
    words = F.split(F.trim(category_name), r"\s+")
    initials = F.transform(F.slice(words, 1, 2), lambda w: F.substring(w, 1, 1))
    return F.upper(F.array_join(initials, ""))


def sku_digits(key: Column, salt: Column | int = 0) -> Column:
    """Eight upper-case hex digits that depend only on the key (and the salt)."""
    salted = F.when(F.lit(salt) == 0, key).otherwise(F.concat(key, F.lit("#"), F.lit(salt).cast("string")))
    return F.upper(F.substring(F.sha2(salted, 256), 1, 8))


def derive_sku(products: DataFrame, categories: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """A stock code per product: category initials, ``-``, eight hex digits.

    NULL when the category is null or unknown. Codes are made unique, also
    against the ``taken`` codes (a frame with a ``sku`` column).
    """
    cats = categories.select(F.col("category_id"), sku_prefix(F.col("name")).alias("_prefix"))
    coded = (products.select("product_id", "category_id")
             .join(cats, "category_id", "left")
             .select("product_id", "_prefix", F.lit(0).alias("_salt"))
             .withColumn("sku", F.when(F.col("_prefix").isNotNull(),
                                       F.concat(F.col("_prefix"), F.lit("-"), sku_digits(F.col("product_id"))))))
    return unique_skus(coded, taken).select("product_id", "sku")


def unique_skus(coded: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Redraw derived codes until none repeats another or a ``taken`` code.

    ``coded`` holds ``product_id, _prefix, _salt, sku``. A taken code always
    keeps its value; among derived codes the smallest product id keeps it.
    """
    while True:
        # Each round reads the last one; its checkpoint cuts the lineage.
        pool = coded.where(F.col("sku").isNotNull()).select("sku", "product_id", F.lit(1).alias("_derived"))
        if taken is not None:
            pool = pool.unionByName(taken.where(F.col("sku").isNotNull()).select(
                "sku", F.lit(None).cast("string").alias("product_id"), F.lit(0).alias("_derived")))
        clash = (pool.groupBy("sku").agg(F.count(F.lit(1)).alias("_n"), F.sum("_derived").alias("_d"))
                 .where("_n > 1 AND _d > 0").select("sku"))
        if clash.isEmpty():
            return coded
        rank = F.row_number().over(Window.partitionBy("sku").orderBy("_derived", "product_id"))
        losers = (pool.join(clash, "sku", "left_semi").withColumn("_r", rank)
                  .where((F.col("_r") > 1) & (F.col("_derived") == 1)).select("product_id", F.lit(True).alias("_redraw")))
        salt = F.when(F.col("_redraw"), F.col("_salt") + 1).otherwise(F.col("_salt"))
        coded = (coded.join(losers, "product_id", "left").withColumn("_salt", salt)
                 .withColumn("sku", F.when(F.col("_redraw"), F.concat(F.col("_prefix"), F.lit("-"),
                                                                      sku_digits(F.col("product_id"), F.col("_salt"))))
                             .otherwise(F.col("sku")))
                 .drop("_redraw").checkpoint())


# ------------------------------------------------------------------- pricing bands

# Pricing bands of the category rules, in priority order:
# (key, price_low, price_high, cost_ratio_low, cost_ratio_high, stock_low, stock_high).
DEFAULT_BAND_RULES = (
    ("Tech", 100, 2000, 0.6, 0.8, 5, 100),
    ("Wear", 20, 200, 0.3, 0.5, 10, 200),
    ("Garden", 30, 500, 0.4, 0.6, 15, 150),
)
# Band for categories no rule matches: price 10-100, cost ratio 0.4-0.6, stock 10-100.
DEFAULT_BAND = (10, 100, 0.4, 0.6, 10, 100)
BAND_COLUMNS = ("price_low", "price_high", "cost_ratio_low", "cost_ratio_high", "stock_low", "stock_high")
_BAND_TYPES = ("double", "double", "double", "double", "int", "int")


def category_bands(products: DataFrame, categories: DataFrame,
                   rules: Sequence[tuple] = DEFAULT_BAND_RULES, default: tuple = DEFAULT_BAND) -> DataFrame:
    """The band of the first rule whose key occurs in the category name (case-sensitive)."""
    named = products.select("product_id", "category_id").join(
        categories.select("category_id", F.col("name").alias("_category")), "category_id", "left")
    name = F.col("_category")
    key = None
    for rule in reversed(rules):
        key = F.when(name.contains(rule[0]), F.lit(rule[0])) if key is None else \
            F.when(name.contains(rule[0]), F.lit(rule[0])).otherwise(key)
    cols = [F.col("product_id"), (key if key is not None else F.lit(None).cast("string")).alias("rule_key")]
    for i, (c, t) in enumerate(zip(BAND_COLUMNS, _BAND_TYPES)):
        value = F.lit(default[i]).cast(t)
        for rule in reversed(rules):
            value = F.when(name.contains(rule[0]), F.lit(rule[i + 1]).cast(t)).otherwise(value)
        cols.append(value.alias(c))
    return named.select(*cols)


# ------------------------------------------------------------------- order charges

TAX_RATE = "0.10"
ORDER_DISCOUNT_SHARE = "0.20"
ORDER_DISCOUNT_LIMIT = "50.00"
LINE_DISCOUNT_SHARE = "0.20"


def order_charges(orders: DataFrame) -> DataFrame:
    """Expected tax (10% of the total) and discount cap (the lesser of 50.00 and 20%
    of the total), both rounded half up to cents, and whether the stored charges fit."""
    total = F.col("total_amount")
    expected_tax = F.round(total * F.lit(TAX_RATE).cast("decimal(3,2)"), 2).cast("decimal(10,2)")
    # least() skips NULLs, so a missing total is tested first.
    cap = F.when(total.isNotNull(), F.least(
        F.lit(ORDER_DISCOUNT_LIMIT).cast("decimal(10,2)"),
        F.round(total * F.lit(ORDER_DISCOUNT_SHARE).cast("decimal(3,2)"), 2))).cast("decimal(10,2)")
    return orders.select(
        "order_id", expected_tax.alias("expected_tax"), cap.alias("discount_cap"),
        (F.abs(F.col("tax_amount") - expected_tax) <= F.lit("0.01").cast("decimal(3,2)")).alias("tax_ok"),
        (F.col("discount_amount") <= cap).alias("discount_ok"))


def line_discount_caps(order_items: DataFrame) -> DataFrame:
    """Line revenue, its 20% discount cap rounded half up to cents, and whether the discount fits."""
    revenue = (F.col("unit_price") * F.col("quantity")).cast("decimal(21,2)")
    cap = F.round(revenue * F.lit(LINE_DISCOUNT_SHARE).cast("decimal(3,2)"), 2).cast("decimal(21,2)")
    return order_items.select("order_item_id", revenue.alias("line_revenue"), cap.alias("discount_cap"),
                              (F.col("discount_amount") <= cap).alias("discount_ok"))


# ------------------------------------------------------------------ activity times

PEAK_HOURS = (18, 22)


def user_activity(users: DataFrame, as_of) -> DataFrame:
    """Whole 24-hour periods from registration to ``as_of`` and the last activity time."""
    at = F.lit(as_of).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", F.col("registration_date"), at)
    days = F.when(micros >= 0, F.floor(micros / F.lit(86_400_000_000))).otherwise(
        -F.floor(-micros / F.lit(86_400_000_000)))
    return users.select("user_id", days.cast("int").alias("days_since_registration"),
                        F.coalesce("last_login", "registration_date").alias("last_activity"))


def session_peak_flags(sessions: DataFrame, peak: tuple[int, int] = PEAK_HOURS) -> DataFrame:
    """Start hour, evening-peak flag (inclusive hours) and whole minutes, rounded down."""
    hour = F.hour("timestamp_start")
    minutes = F.floor(F.timestamp_diff("MICROSECOND", F.col("timestamp_start"), F.col("timestamp_end"))
                      / F.lit(60_000_000))
    return sessions.select("session_id", hour.alias("start_hour"),
                           hour.between(peak[0], peak[1]).alias("is_peak"),
                           minutes.cast("bigint").alias("duration_minutes"))


def activity_end(start: Column, minutes: Column | None = None, days: Column | None = None) -> Column:
    """End time = start + minutes, or + days."""
    if minutes is not None:
        return F.timestamp_add("MINUTE", minutes, start)
    return F.timestamp_add("DAY", days, start)


#: The channels whose sessions carry a campaign tag, by marketing medium.
CHANNELS = {"cpc": "paid_search", "email": "email"}


def campaign_tag(channel: Column, slug: Column, ts: Column) -> Column:
    """``<channel>_<slug>_<yyyyMM>`` for paid search and email, NULL for other channels or if a part is null."""
    tag = F.concat(channel, F.lit("_"), slug, F.lit("_"), F.date_format(ts, "yyyyMM"))
    return F.when(channel.isin(*CHANNELS.values()), tag)


def campaign_tags(sessions: DataFrame) -> DataFrame:
    """Per session the tag that its channel, campaign name and month make, and whether its campaign follows that rule.

    The campaign name is the text between a leading channel and the next underscore. A session of another channel
    should carry no campaign.
    """
    campaign = F.col("utm_campaign")
    medium = F.create_map(*[F.lit(x) for pair in CHANNELS.items() for x in pair])
    channel = F.try_element_at(medium, F.col("utm_medium"))
    slug = F.when(campaign.startswith(F.concat(channel, F.lit("_"))),
                  F.nullif(F.split_part(F.substr(campaign, F.length(channel) + 2), F.lit("_"), F.lit(1)), F.lit("")))
    expected = campaign_tag(channel, slug, F.col("timestamp_start"))
    return sessions.select("session_id", expected.alias("expected_tag"),
                           F.when(channel.isNotNull(), F.coalesce(campaign == expected, F.lit(False)))
                           .otherwise(campaign.isNull()).alias("tag_ok"))


def view_duration(seconds: Column) -> Column:
    """Whole seconds to a day-to-second interval; NULL stays NULL."""
    return F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def duration_seconds(interval: Column) -> Column:
    """A day-to-second interval to whole seconds; the inverse of :func:`view_duration`."""
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum((F.extract(F.lit(part), interval) * n for part, n in parts.items()), F.lit(0)).cast("bigint")


# ------------------------------------------------------------- category documents


def path_key(*parts: Column) -> Column:
    """A stable id-shaped key of a name path (unambiguous in the parts)."""
    h = F.sha2(F.to_json(F.array(*parts)), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def flatten_categories(nested: DataFrame) -> DataFrame:
    """Roots carrying a map of subcategory name to description become one row per
    root and per child, keyed by a hash of the name path."""
    root_key = path_key(F.col("name"))
    roots = nested.select(F.col("name").alias("main_category"), F.lit(None).cast("string").alias("subcategory"),
                          "description", root_key.alias("category_key"),
                          F.lit(None).cast("string").alias("parent_key"))
    children = (nested.select("name", root_key.alias("_root"),
                              F.explode("subcategories").alias("_child", "_desc"))
                .select(F.col("name").alias("main_category"), F.col("_child").alias("subcategory"),
                        F.col("_desc").alias("description"),
                        path_key(F.col("name"), F.col("_child")).alias("category_key"),
                        F.col("_root").alias("parent_key")))
    return roots.unionByName(children)



# ---------------------------------------------------------------- reference SQL

EMAIL_FINGERPRINTS_SQL = "SELECT user_id, sha256(email) AS email_sha256 FROM users"


def _pref_sql(path: str, name: str, kind: str) -> str:
    cast = "VARCHAR" if kind == "VARCHAR" else "BOOLEAN"
    return (f"CASE WHEN json_valid(preferences) AND json_type(preferences, '{path}') = '{kind}' "
            f"THEN CAST(json_extract_string(preferences, '{path}') AS {cast}) END AS {name}")


USER_PREFERENCES_SQL = "SELECT user_id, " + ", ".join(
    [_pref_sql(f"$.{k}", k, "VARCHAR") for k in PREFERENCE_TEXT]
    + [_pref_sql(f"$.{k}", k, "BOOLEAN") for k in PREFERENCE_FLAGS]
    + [_pref_sql(f"$.marketing.{k}", k, "BOOLEAN") for k in MARKETING_FLAGS]) + " FROM users"

CATEGORY_BANDS_SQL = """
WITH p AS (SELECT p.product_id, c.name FROM products p LEFT JOIN product_categories c USING (category_id)),
r AS (SELECT product_id,
             CASE WHEN contains(name, 'Tech') THEN 'Tech' WHEN contains(name, 'Wear') THEN 'Wear'
                  WHEN contains(name, 'Garden') THEN 'Garden' END AS rule_key FROM p)
SELECT product_id, rule_key,
       CAST(CASE rule_key WHEN 'Tech' THEN 100 WHEN 'Wear' THEN 20 WHEN 'Garden' THEN 30 ELSE 10 END AS DOUBLE) AS price_low,
       CAST(CASE rule_key WHEN 'Tech' THEN 2000 WHEN 'Wear' THEN 200 WHEN 'Garden' THEN 500 ELSE 100 END AS DOUBLE) AS price_high,
       CASE rule_key WHEN 'Tech' THEN 0.6 WHEN 'Wear' THEN 0.3 WHEN 'Garden' THEN 0.4 ELSE 0.4 END::DOUBLE AS cost_ratio_low,
       CASE rule_key WHEN 'Tech' THEN 0.8 WHEN 'Wear' THEN 0.5 WHEN 'Garden' THEN 0.6 ELSE 0.6 END::DOUBLE AS cost_ratio_high,
       CASE rule_key WHEN 'Tech' THEN 5 WHEN 'Wear' THEN 10 WHEN 'Garden' THEN 15 ELSE 10 END AS stock_low,
       CASE rule_key WHEN 'Tech' THEN 100 WHEN 'Wear' THEN 200 WHEN 'Garden' THEN 150 ELSE 100 END AS stock_high
FROM r
"""

CAMPAIGN_TAGS_SQL = f"""
WITH s AS ({stored_sql("sessions", "session_id", ("session_id",))}),
c AS (SELECT *, CASE utm_medium WHEN 'cpc' THEN 'paid_search' WHEN 'email' THEN 'email' END AS channel FROM s),
t AS (SELECT session_id, utm_campaign, channel,
             CASE WHEN starts_with(utm_campaign, channel || '_')
                  THEN channel || '_' || nullif(split_part(substr(utm_campaign, length(channel) + 2), '_', 1), '')
                       || '_' || strftime(timestamp_start, '%Y%m') END AS expected_tag FROM c)
SELECT session_id, expected_tag,
       CASE WHEN channel IS NULL THEN utm_campaign IS NULL
            ELSE coalesce(utm_campaign = expected_tag, false) END AS tag_ok
FROM t
"""

USER_ACTIVITY_SQL = """
SELECT user_id,
       CAST(trunc((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(registration_date)) / 86400000000) AS INTEGER)
         AS days_since_registration,
       coalesce(last_login, registration_date) AS last_activity
FROM users
"""

_ORDERS = current_sql("order_events", "order_id", ORDER_MUTABLE)
_OI = stored_sql("order_items", "order_item_id")

ORDER_CHARGES_SQL = f"""
WITH o AS ({_ORDERS}),
c AS (SELECT order_id, tax_amount, discount_amount,
             CAST(round(total_amount * 0.10, 2) AS DECIMAL(10,2)) AS expected_tax,
             CAST(CASE WHEN total_amount IS NOT NULL THEN least(50.00, round(total_amount * 0.20, 2)) END
                  AS DECIMAL(10,2)) AS discount_cap FROM o)
SELECT order_id, expected_tax, discount_cap, abs(tax_amount - expected_tax) <= 0.01 AS tax_ok,
       discount_amount <= discount_cap AS discount_ok
FROM c
"""

LINE_DISCOUNT_CAPS_SQL = f"""
WITH oi AS ({_OI})
SELECT order_item_id, unit_price * quantity AS line_revenue,
       round(unit_price * quantity * 0.20, 2) AS discount_cap,
       discount_amount <= round(unit_price * quantity * 0.20, 2) AS discount_ok
FROM oi
"""

SESSION_PEAK_FLAGS_SQL = f"""
WITH s AS ({stored_sql("sessions", "session_id")})
SELECT session_id, hour(timestamp_start) AS start_hour, hour(timestamp_start) BETWEEN 18 AND 22 AS is_peak,
       CAST(floor((epoch_us(timestamp_end) - epoch_us(timestamp_start)) / 60000000) AS BIGINT) AS duration_minutes
FROM s
"""

VIEW_DURATIONS_SQL = f"""
WITH v AS ({stored_sql("product_views", "view_id")})
SELECT view_id, to_seconds(view_duration) AS view_duration FROM v
"""
