"""What the columns of the published relations mean."""

from __future__ import annotations

_CUSTOMER = {
    "customer_id": "Unique customer identifier",
    "email": "Customer email address",
    "name": "Customer name as entered in the shop",
    "country": "Country the customer gave; may be missing",
    "city": "City the customer gave; may be missing",
    "created_at": "Time at which the account was opened",
    "updated_at": "Time of the account's last change",
}
_PRODUCT = {
    "product_id": "Unique product identifier",
    "name": "Product name in the catalogue",
    "category": "Category under which the product is listed",
    "current_price": "Current product price",
    "created_at": "Time at which the product was listed",
    "updated_at": "Time of the catalogue entry's last change",
}
_ORDER = {
    "order_id": "Unique order identifier",
    "customer_id": "Customer who placed the order; missing for guests",
    "status": "Latest known status of the order",
    "total_amount": "Amount charged for the whole order",
    "created_at": "Time at which the order was placed",
    "updated_at": "Time of the order's last change",
}
_LINE = {
    "order_item_id": "Unique order line identifier",
    "order_id": "Order that the line belongs to",
    "product_id": "Product sold",
    "quantity": "Units sold on this line",
    "price_at_purchase": "Price of one unit when the order was placed",
    "total_item_amount": "Quantity times price at purchase",
    "updated_at": "Time of the order's last change when the line was extracted",
}


def _raw(columns: dict[str, str], key: str, **renamed: str) -> dict[str, str]:
    """Descriptions under the names that the source tables use."""
    names = {key: "id"} | {new: old for old, new in renamed.items()}
    return {names.get(column, column): text for column, text in columns.items()}


#: By relation and column, in the relation's order of columns.
DESCRIPTIONS: dict[str, dict[str, str]] = {
    "raw_customers": _raw(_CUSTOMER, "customer_id"),
    "raw_products": _raw(_PRODUCT, "product_id", price="current_price"),
    "raw_orders": _raw(_ORDER, "order_id"),
    "raw_order_items": {c: t for c, t in _raw(_LINE, "order_item_id").items() if c != "total_item_amount"},
    "dim_customers": _CUSTOMER,
    "dim_products": _PRODUCT,
    "fct_orders": _ORDER,
    "fct_order_items": _LINE,
    "customer_lifetime_value": {c: _CUSTOMER[c] for c in ("customer_id", "email", "name", "country", "city")}
    | {
        "total_lifetime_value": "Total amount spent by customer across all orders",
        "order_count": "Total number of orders placed by customer",
        "avg_order_value": "Average order value for this customer",
        "first_order_date": "Time of the customer's first order",
        "last_order_date": "Time of the customer's latest order",
        "customer_tenure_days": "Days from the first to the latest order",
    },
    "product_performance": {
        "product_id": "Unique product identifier",
        "product_name": "Product name in the catalogue",
        "category": "Product category",
        "current_price": "Current product price",
        "total_revenue": "Total revenue generated by this product",
        "units_sold": "Total units sold",
        "avg_price": "Average selling price",
        "order_count": "Number of different orders with this product",
        "first_sale_date": "Time of the first sale, as of the order's last change",
        "last_sale_date": "Time of the latest sale, as of the order's last change",
    },
    "unsold_products": {
        "product_id": "Product ID that has never been sold",
        "product_name": "Product name in the catalogue",
        "category": "Category under which the product is listed",
        "current_price": "Current product price",
        "product_created_at": "Time at which the product was listed",
        "days_since_creation": "Days that the product has been listed",
    },
}
