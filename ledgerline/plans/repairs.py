"""How many rows of each extract the silver load drops or repairs, and why.

Each repair is a condition on a silver row and the bronze row it was made of.
The rows are counted while the silver tables are written, so the report costs no
further pass over the sales lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline import AS_OF, LOAD_TIME
from ledgerline.plans import silver

RAW = "raw_"
REPORT = "table_name STRING, repair STRING, rows_affected LONG, total_rows LONG"


def changed(column: str, kind: str | None = None) -> Column:
    """Whether silver has another value than bronze; NULL equals only NULL."""
    raw = F.col(RAW + column)
    return ~F.col(column).eqNullSafe(raw.cast(kind) if kind else raw)


def missing(*columns: str) -> Column:
    return reduce(Column.__or__, [F.col(c).isNull() for c in columns])


def rules(as_of: str) -> dict[str, dict[str, Column]]:
    """The repairs of each extract, as conditions on silver columns and on bronze ones named ``raw_...``."""
    return {
        "crm_cust_info": {
            "trimmed_name": changed("cst_firstname") | changed("cst_lastname"),
            "unknown_marital_status": F.col("cst_marital_status") == "n/a",
            "unknown_gender": F.col("cst_gndr") == "n/a",
        },
        "crm_prd_info": {
            "missing_cost": missing("raw_prd_cost"),
            "unknown_line": F.col("prd_line") == "na",
            "end_date_replaced": changed("prd_end_dt", "date"),
        },
        "crm_sales_details": {
            "unusable_date": missing("sls_order_dt", "sls_ship_dt", "sls_due_dt"),
            "amount_repaired": changed("sls_sales"),
            "price_repaired": changed("sls_price"),
        },
        "erp_cust_az12": {
            "future_birth_date": F.col("raw_bdate") > F.lit(as_of).cast("date"),
            "unknown_gender": F.col("gen") == "n/a",
        },
        "erp_loc_a101": {"unknown_country": F.col("cntry") == "n/a"},
    }


class RepairCounts:
    """Silver tables that count their repairs while they are written."""

    def __init__(self, bronze: dict[str, DataFrame], as_of: str = AS_OF, load_time: str = LOAD_TIME) -> None:
        self.spark = bronze["crm_cust_info"].sparkSession
        self.bronze, self.rules = bronze, rules(as_of)
        self.counts = {name: Observation() for name in self.rules}
        raw = {name: bronze[name].select("*", *[F.col(c).alias(RAW + c) for c in bronze[name].columns]) for name in self.rules}
        keep = {name: [RAW + c for c in bronze[name].columns] for name in self.rules}
        both = {
            "crm_cust_info": silver.silver_customers(raw["crm_cust_info"], load_time, keep["crm_cust_info"]),
            "crm_prd_info": silver.silver_products(raw["crm_prd_info"], load_time, keep["crm_prd_info"]),
            "crm_sales_details": silver.silver_sales(raw["crm_sales_details"], load_time, keep["crm_sales_details"]),
            "erp_cust_az12": silver.silver_demographics(raw["erp_cust_az12"], as_of, load_time, keep["erp_cust_az12"]),
            "erp_loc_a101": silver.silver_locations(raw["erp_loc_a101"], load_time, keep["erp_loc_a101"]),
        }
        #: To be written, each once.
        self.tables = {name: self._counted(name, df).drop(*keep[name]) for name, df in both.items()}
        self.tables["erp_px_cat_g1v2"] = silver.silver_categories(bronze["erp_px_cat_g1v2"], load_time)

    def _counted(self, name: str, df: DataFrame) -> DataFrame:
        counters = [F.count_if(rule).alias(repair) for repair, rule in self.rules[name].items()]
        return df.observe(self.counts[name], F.count(F.lit(1)).alias("rows"), *counters)

    def report(self) -> DataFrame:
        """One row per extract and repair, once all tables are written: rows affected, and the extract's rows.

        Customer rows that silver doesn't keep are reported as well: those without
        an id, and those that another row of their id supersedes. With the kept
        ones they make up the extract.
        """
        customers = self.bronze["crm_cust_info"].agg(F.count(F.lit(1)), F.count_if(F.col("cst_id").isNull())).first()
        found = []
        for name, rules_ in self.rules.items():
            counts = self.counts[name].get
            total = customers[0] if name == "crm_cust_info" else counts["rows"]
            found += [(name, repair, counts[repair], total) for repair in rules_]
        kept = self.counts["crm_cust_info"].get["rows"]
        found += [("crm_cust_info", "no_customer_id", customers[1], customers[0]), ("crm_cust_info", "superseded", customers[0] - customers[1] - kept, customers[0])]
        return self.spark.createDataFrame(found, REPORT)
