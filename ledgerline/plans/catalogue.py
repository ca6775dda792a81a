"""The data catalogue: what the gold tables and their columns hold, stored with the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.sources.schemas import GOLD_TABLES
from ledgerline.sources.warehouse import Description, Warehouse

DESCRIPTIONS = {
    "dim_customers": Description(
        "Customers with their personal details and country, for analysing sales by customer.",
        {
            "customer_key": "Surrogate key of the row, numbered from 1 without gaps; the sales fact refers to it.",
            "customer_id": "Number of the customer in the CRM system.",
            "customer_number": "Alphanumeric customer number that the CRM and ERP systems share.",
            "first_name": "First name, without surrounding spaces.",
            "last_name": "Family name, without surrounding spaces.",
            "country": "Country of residence by name, n/a if unknown; NULL for customers without a location row.",
            "marital_status": "Married, Single or n/a.",
            "gender": "Female, Male or n/a, as the CRM system has it.",
            "birthdate": "Date of birth; NULL if unknown or in the future when loaded.",
            "create_date": "Date on which the customer row was created in the CRM system.",
        },
    ),
    "dim_products": Description(
        "Products in their current version with category and cost, for analysing sales by product.",
        {
            "product_key": "Surrogate key of the row, numbered from 1 without gaps; the sales fact refers to it.",
            "product_id": "Number of the product version in the CRM system.",
            "product_number": "Product number as order lines give it, without the category prefix.",
            "product_name": "Name of the product.",
            "category_id": "Code of the product's category and subcategory.",
            "category": "Main category, such as Bikes; NULL if the category code is unknown.",
            "subcategory": "Finer group within the category; NULL if the category code is unknown.",
            "maintenance": "Whether the product needs maintenance: Yes or No.",
            "cost": "Unit cost in whole currency units; 0 if the source had none.",
            "product_line": "Product line: Mountain, Road, Touring, Other sales, or na if unknown.",
            "start_date": "First day on which this version of the product was valid.",
        },
    ),
    "fact_sales": Description(
        "Order lines with keys to customers and products, the source of all sales figures.",
        {
            "order_number": "Number of the order; an order has one or more lines.",
            "product_key": "Key of the product's current version in dim_products; NULL if the product is unknown.",
            "customer_key": "Key of the buyer in dim_customers; NULL if the customer is unknown.",
            "order_date": "Date of the order; NULL if the source had no valid date.",
            "shipping_date": "Date on which the line was shipped; NULL if the source had no valid date.",
            "due_date": "Date on which the line was due; NULL if the source had no valid date.",
            "sales_amount": "Amount of the line in whole currency units: quantity times price.",
            "quantity": "Units sold on the line.",
            "price": "Price of one unit in whole currency units.",
        },
    ),
}

COLUMNS = "table_name STRING, table_description STRING, column_name STRING, ordinal_position INT, data_type STRING, description STRING"


def gold_catalogue(warehouse: Warehouse, tables: tuple[str, ...] = GOLD_TABLES) -> DataFrame:
    """Every column of the published gold tables with the descriptions stored there."""
    catalog = warehouse.spark.catalog
    rows = []
    for table in tables:
        name = f"{warehouse.database('gold')}.{table}"
        about = catalog.getTable(name).description
        rows += [(table, about, c.name, i, c.dataType, c.description) for i, c in enumerate(catalog.listColumns(name), 1)]
    return warehouse.spark.createDataFrame(rows, COLUMNS)
