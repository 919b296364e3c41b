"""Table contracts: the declared schema, keys and widths of the eight shop tables.

One contract per target table drives the type conversion of the load, the
constraint checks, the staging column lists and the database DDL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

MONEY = "decimal(10,2)"
TS = "timestamp_ntz"

# Target types use Spark SQL type names.
STRING, INT = "string", "int"


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    width: int | None = None      # declared varchar width, in characters
    required: bool = False        # declared NOT NULL (primary-key parts are implied)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    renames: dict[str, str] = field(default_factory=dict)

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)

    def is_required(self, name: str) -> bool:
        return name in self.primary_key or self.column(name).required

    def columns_of_type(self, type_name: str) -> list[str]:
        return [c.name for c in self.columns if c.type == type_name]


def _c(name, type_=STRING, width=None, required=False):
    return Column(name, type_, width, required)


CUSTOMERS = TableContract(
    "customers",
    (_c("customer_id", width=32), _c("customer_unique_id", width=32, required=True),
     _c("customer_zip_code_prefix", width=10), _c("customer_city", width=100),
     _c("customer_state", width=2)),
    ("customer_id",))

SELLERS = TableContract(
    "sellers",
    (_c("seller_id", width=32), _c("seller_zip_code_prefix", width=10),
     _c("seller_city", width=100), _c("seller_state", width=2)),
    ("seller_id",))

CATEGORY_TRANSLATION = TableContract(
    "category_translation",
    (_c("product_category_name", width=100), _c("product_category_name_english", width=100)),
    ("product_category_name",))

# The shop's export misspells two product headers; the load renames them.
PRODUCT_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

PRODUCTS = TableContract(
    "products",
    (_c("product_id", width=32), _c("product_category_name", width=100),
     _c("product_name_length", INT), _c("product_description_length", INT),
     _c("product_photos_qty", INT), _c("product_weight_g", INT), _c("product_length_cm", INT),
     _c("product_height_cm", INT), _c("product_width_cm", INT)),
    ("product_id",),
    (ForeignKey("product_category_name", "category_translation", "product_category_name"),),
    PRODUCT_RENAMES)

ORDERS = TableContract(
    "orders",
    (_c("order_id", width=32), _c("customer_id", width=32, required=True),
     _c("order_status", width=20), _c("order_purchase_timestamp", TS),
     _c("order_approved_at", TS), _c("order_delivered_carrier_date", TS),
     _c("order_delivered_customer_date", TS), _c("order_estimated_delivery_date", TS)),
    ("order_id",),
    (ForeignKey("customer_id", "customers", "customer_id"),))

ORDER_ITEMS = TableContract(
    "order_items",
    (_c("order_id", width=32), _c("order_item_id", INT),
     _c("product_id", width=32, required=True), _c("seller_id", width=32, required=True),
     _c("shipping_limit_date", TS), _c("price", MONEY), _c("freight_value", MONEY)),
    ("order_id", "order_item_id"),
    (ForeignKey("order_id", "orders", "order_id"),
     ForeignKey("product_id", "products", "product_id"),
     ForeignKey("seller_id", "sellers", "seller_id")))

ORDER_PAYMENTS = TableContract(
    "order_payments",
    (_c("order_id", width=32), _c("payment_sequential", INT), _c("payment_type", width=20),
     _c("payment_installments", INT), _c("payment_value", MONEY)),
    ("order_id", "payment_sequential"),
    (ForeignKey("order_id", "orders", "order_id"),))

ORDER_REVIEWS = TableContract(
    "order_reviews",
    (_c("review_id", width=32), _c("order_id", width=32, required=True),
     _c("review_score", INT), _c("review_comment_title"), _c("review_comment_message"),
     _c("review_creation_date", TS), _c("review_answer_timestamp", TS)),
    ("review_id",),
    (ForeignKey("order_id", "orders", "order_id"),))

# Parents before children: the order in which the load appends.
TABLES: tuple[TableContract, ...] = (
    CUSTOMERS, SELLERS, CATEGORY_TRANSLATION, PRODUCTS,
    ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS,
)
BY_NAME = {t.name: t for t in TABLES}
TABLE_NAMES = [t.name for t in TABLES]

# Product numbers arrive as doubles and must be whole numbers within int range.
PRODUCT_NUMBERS = PRODUCTS.columns_of_type(INT)

# Timestamp text columns the load parses, as (table, column).
TIMESTAMP_COLUMNS = [(t.name, c) for t in TABLES for c in t.columns_of_type(TS)]

# The declared data tests of the staging models: (table, column, test, parent).
DATA_TESTS: tuple[tuple[str, str, str, str | None], ...] = (
    ("customers", "customer_id", "unique", None),
    ("customers", "customer_id", "not_null", None),
    ("sellers", "seller_id", "unique", None),
    ("sellers", "seller_id", "not_null", None),
    ("category_translation", "product_category_name", "unique", None),
    ("category_translation", "product_category_name", "not_null", None),
    ("products", "product_id", "unique", None),
    ("products", "product_id", "not_null", None),
    ("products", "product_category_name", "relationships", "category_translation"),
    ("orders", "order_id", "unique", None),
    ("orders", "order_id", "not_null", None),
    ("orders", "customer_id", "not_null", None),
    ("orders", "customer_id", "relationships", "customers"),
    ("order_items", "order_id", "not_null", None),
    ("order_items", "order_id", "relationships", "orders"),
    ("order_payments", "order_id", "not_null", None),
    ("order_payments", "order_id", "relationships", "orders"),
    ("order_reviews", "review_id", "unique", None),
    ("order_reviews", "review_id", "not_null", None),
    ("order_reviews", "order_id", "not_null", None),
    ("order_reviews", "order_id", "relationships", "orders"),
)

# Click events: the keys a message value may carry, with their Spark types.
EVENT_FIELDS = (
    ("event_id", "string"), ("event_type", "string"), ("customer_id", "string"),
    ("session_id", "string"), ("timestamp", "string"), ("user_agent", "string"),
    ("ip_address", "string"), ("product_id", "string"), ("search_query", "string"),
    ("quantity", "int"),
)

# Which optional keys apply to which event types.
PRODUCT_EVENT_TYPES = ("page_view", "add_to_cart", "remove_from_cart", "checkout")
SEARCH_EVENT_TYPES = ("search",)
QUANTITY_EVENT_TYPES = ("add_to_cart", "checkout")

BOT_THRESHOLD = 5
WINDOW = "30 seconds"
SUSPICIOUS = "SUSPICIOUS (bot-like)"
NORMAL = "normal"
