"""Fixed schemas of the catalog, the raw listing drops and the API request log."""

from pyspark.sql import types as T

# Sixteen listing columns as they appear in a landed CSV drop, in file order.
LISTING_COLUMNS = [
    "product_id", "product_name", "category", "discounted_price", "actual_price",
    "discount_percentage", "rating", "rating_count", "about_product", "user_id",
    "user_name", "review_id", "review_title", "review_content", "img_link", "product_link",
]

# The raw numeric text columns the cleaners parse.
RAW_NUMERIC_COLUMNS = ["discounted_price", "actual_price", "discount_percentage", "rating", "rating_count"]

RAW_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LISTING_COLUMNS])

LISTING_RAW_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("scraped_at", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in LISTING_COLUMNS]
)

PRICE_TYPE = T.DecimalType(12, 2)
DISCOUNT_TYPE = T.DecimalType(6, 2)
RATING_TYPE = T.DecimalType(3, 1)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category", T.StringType(), False),
        T.StructField("discounted_price", PRICE_TYPE, True),
        T.StructField("actual_price", PRICE_TYPE, True),
        T.StructField("discount_pct", DISCOUNT_TYPE, True),
        T.StructField("rating", RATING_TYPE, True),
        T.StructField("rating_count", T.LongType(), True),
        T.StructField("about_product", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("user_name", T.StringType(), True),
        T.StructField("review_id", T.StringType(), True),
        T.StructField("review_title", T.StringType(), True),
        T.StructField("review_content", T.StringType(), True),
        T.StructField("img_link", T.StringType(), True),
        T.StructField("product_link", T.StringType(), True),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

# The product-detail shape returned by search and paging (reviewer ids left out).
DETAIL_COLUMNS = [
    "product_id", "product_name", "category", "discounted_price", "actual_price",
    "discount_pct", "rating", "rating_count", "img_link", "product_link", "id",
    "about_product", "review_title", "review_content",
]

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("endpoint", T.StringType(), False),
    ]
    + [
        T.StructField(c, T.StringType(), True)
        for c in ["category", "min_price", "max_price", "min_rating", "top_n", "skip", "row_limit", "client"]
    ]
)
