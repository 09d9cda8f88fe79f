"""shelfscope: product-catalog analytics on Spark.

Turns raw e-commerce listing drops (prices such as ``₹1,299``, discounts such as
``64%``, free-text ratings) into a typed catalog and answers the questions a shop
dashboard asks of it: search and paging, most-reviewed and best-rated products,
headline price figures, revenue and price distribution per category, and the most
frequent words in reviews. Every job is a function from DataFrames to a DataFrame
built from Spark's own expressions, so Catalyst plans it and it scales out.
"""

__version__ = "0.1.0"
