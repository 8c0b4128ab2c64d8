"""Source columns that the built-in queries report for the three datasets with existing raw tables."""

CUSTOMER_COLUMNS = ("id", "name", "email", "city", "address", "note")
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "ordered_at",
    "status",
    "total",
    "items",
    "shipping",
)
INSURANCE_COLUMNS = ("age", "sex", "bmi", "children", "smoker", "region", "charges")
