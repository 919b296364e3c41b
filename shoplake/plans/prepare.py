"""Preparing the eight landing tables for loading.

``stage`` repairs the known defects but keeps values as they arrived, so the
constraint gate can see a value that type conversion would null out;
``conform_all`` then gives every table its declared names and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoplake.contracts import BY_NAME, TABLES
from shoplake.operators.clean import conform, missing_keys, rename_columns
from shoplake.operators.rows import first_per_key

POSITION = ("_file", "_row")
LOOKUP_KEY, LOOKUP_LABEL = "product_category_name", "product_category_name_english"


def _without_position(df: DataFrame) -> DataFrame:
    return df.drop(*POSITION)


def fallback_rows(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """One lookup row per category that products use and the lookup lacks,
    labelled with the category name itself."""
    return (missing_keys(products, lookup, LOOKUP_KEY)
            .select(LOOKUP_KEY, F.col(LOOKUP_KEY).alias(LOOKUP_LABEL)))


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """First row per review id in file order (files by path, then row position)."""
    if not set(POSITION) <= set(reviews.columns):
        raise ValueError("reviews need _file and _row positions to tell which copy came first; "
                         "read them with read_landing or read_landing_csv")
    return first_per_key(reviews, ["review_id"], list(POSITION))


def stage(landing: dict[str, DataFrame],
          observations: dict[str, Observation] | None = None,
          positions: bool = False) -> dict[str, DataFrame]:
    """Renamed, patched and deduplicated tables, values as they arrived.

    ``landing`` may hold only some of the tables; the lookup needs the products
    beside it. The frames may carry ``_file``/``_row`` positions; reviews need
    them to tell which copy came first. With ``observations`` the review
    input count (``reviews_in``) and the patched keys (``keys_patched``) are
    recorded as side effects of whichever action runs the plan. ``positions`` keeps
    the rows' positions; they are null for added lookup rows.
    """
    obs = observations or {}
    staged = {t.name: rename_columns(landing[t.name], t.renames) for t in TABLES if t.name in landing}
    if "category_translation" in staged:
        products = _without_position(staged["products"])
        lookup = staged["category_translation"]
        fallback = fallback_rows(products, lookup)
        if "keys_patched" in obs:
            fallback = fallback.observe(obs["keys_patched"], F.count(F.lit(1)).alias("rows"))
        staged["category_translation"] = lookup.unionByName(fallback, allowMissingColumns=True).select(
            LOOKUP_KEY, LOOKUP_LABEL, *(c for c in POSITION if c in lookup.columns))
    if "order_reviews" in staged:
        reviews = staged["order_reviews"]
        if "reviews_in" in obs:
            reviews = reviews.observe(obs["reviews_in"], F.count(F.lit(1)).alias("rows"))
        staged["order_reviews"] = dedup_reviews(reviews)
    return staged if positions else {name: _without_position(df) for name, df in staged.items()}


def conform_all(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Declared names, order and types for every staged table."""
    return {name: conform(df, BY_NAME[name]) for name, df in staged.items()}
