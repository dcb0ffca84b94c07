"""Schema definitions for the input tables."""

from collections.abc import Mapping

MONEY = "decimal(18,4)"
# Storage type for aggregated monetary amounts.
TOTAL = "decimal(38,4)"

SCHEMAS: dict[str, dict[str, str]] = {
    "fact_sales": {
        "salesordernumber": "string",
        "orderdate": "date",
        "productkey": "bigint",
        "resellerkey": "bigint",
        "employeekey": "bigint",
        "salesterritorykey": "bigint",
        "quantity": "int",
        "sales": MONEY,
        "cost": MONEY,
        "loaded_at": "timestamp_ntz",
    },
    "dim_product": {"productkey": "bigint", "product": "string", "category": "string"},
    "dim_region": {
        "salesterritorykey": "bigint",
        "region": "string",
        "country": "string",
    },
    "dim_reseller": {"resellerkey": "bigint", "reseller": "string"},
    "dim_salesperson": {"employeekey": "bigint", "salesperson": "string"},
    "customer_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "category": "string",
        "order_amount": "double",
        "status": "string",
        "country": "string",
        "order_date": "date",
        "updated_at": "timestamp_ntz",
    },
    "sales_csv": {
        "salesordernumber": "string",
        "productkey": "bigint",
        "employeekey": "bigint",
        "quantity": "int",
        "unitprice": MONEY,
        "sales": MONEY,
        "cost": MONEY,
        "orderdate": "date",
    },
    "salesperson_csv": {
        "employeekey": "bigint",
        "employeeid": "bigint",
        "salesperson": "string",
        "title": "string",
        "upn": "string",
        "managerkey": "bigint",
    },
    "targets_csv": {"employeekey": "bigint", "target": MONEY, "targetmonth": "date"},
    "reseller_csv": {
        "resellerkey": "bigint",
        "reseller": "string",
        "businesstype": "string",
        "city": "string",
        "state_province": "string",
        "country_region": "string",
    },
    "region_csv": {
        "salesterritorykey": "bigint",
        "region": "string",
        "country": "string",
    },
}

# Measure columns that jobs aggregate or compare numerically, across all tables.
MEASURES = frozenset(
    {"quantity", "unitprice", "sales", "cost", "target", "order_amount"}
)


def normalize_column_name(name: str) -> str:
    """Normalize a source column name to the naming convention used by the jobs.

    ``State-Province`` becomes ``state_province`` and ``Unit Price`` becomes ``unitprice``.
    """
    return name.lower().replace("-", "_").replace(" ", "")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in column_types.items()
    )
