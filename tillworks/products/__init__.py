"""Product analytics: rankings, prices, market basket analysis and entity resolution."""

from tillworks.products.baskets import (
    basket_pairs,
    frequent_itemsets,
    product_copurchase_rank,
)
from tillworks.products.identity import product_fuzzy_merge, product_identity_groups
from tillworks.products.ledger import product_sales_ledger
from tillworks.products.prices import price_elasticity, product_price_history
from tillworks.products.ranking import product_abc_classes, top_products_per_country

__all__ = [
    "basket_pairs",
    "frequent_itemsets",
    "price_elasticity",
    "product_abc_classes",
    "product_copurchase_rank",
    "product_fuzzy_merge",
    "product_identity_groups",
    "product_price_history",
    "product_sales_ledger",
    "top_products_per_country",
]
