"""Taxi trip dataset: one row per meter record, with no primary key."""

from __future__ import annotations

from tierwell.datasets.dataset import Dataset
from tierwell.functions.clock import DAYPARTS
from tierwell.operators.rules import Curation, above_zero, not_null
from tierwell.periods import LOAD_TIMESTAMP_COLUMN, FileNaming

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pulocationid", "dolocationid")

# Match key: the columns that do not change when a trip is corrected or refunded.
TRIP_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE)

# Source columns in file order, mapped to their bronze types.
TRIP_TYPES = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Silver table schema.
SILVER_TYPES = {
    "vendorid": "bigint",
    "passenger_count": "int",
    "total_amount": "double",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "year": "int",
    "month": "int",
    LOAD_TIMESTAMP_COLUMN: "timestamp",
}

# Duplicates, refunds and implausible values are intentionally allowed; the audits report them.
TRIP_RULES = (
    not_null("null_amount", "total_amount"),
    above_zero("no_passengers", "passenger_count"),
    not_null("null_pickup", PICKUP),
    not_null("null_dropoff", DROPOFF),
    not_null("null_year", "year"),
    not_null("null_month", "month"),
)

AMOUNT_VIEW = "gold_media_valor_total_mes"
PASSENGERS_VIEW = "gold_media_passageiros_hora"
DAYPART_VIEW = "gold_demanda_faixa_horaria"

MEAN_AMOUNT_BY_MONTH_AND_LOAD = """
    SELECT month AS des_mes, avg(total_amount) AS val_media_total_mes, dat_import
    FROM {silver}
    GROUP BY ALL
    ORDER BY des_mes, dat_import
"""

MEAN_MAY_PASSENGERS_BY_HOUR_AND_LOAD = """
    SELECT num_horas, if(num_horas < 12, 'AM', 'PM') AS des_am_pm,
           avg(passenger_count) AS val_media_passageiros_hora, dat_import
    FROM (SELECT *, hour(tpep_pickup_datetime) AS num_horas FROM {silver} WHERE month = 5)
    GROUP BY num_horas, dat_import
    ORDER BY num_horas, dat_import
"""

DEMAND_BY_DAYPART = f"""
    SELECT array{DAYPARTS}[CAST(hour(tpep_pickup_datetime) / 6 AS INT)] AS des_periodo,
           count(*) AS num_qtd_corridas, sum(total_amount) AS val_total_periodo
    FROM {{silver}}
    GROUP BY ALL
    ORDER BY num_qtd_corridas DESC, des_periodo
"""

TAXI = Dataset(
    name="taxi",
    naming=FileNaming("yellow_tripdata_"),
    types=TRIP_TYPES,
    silver=Curation(SILVER_TYPES, TRIP_RULES),
    views={
        AMOUNT_VIEW: MEAN_AMOUNT_BY_MONTH_AND_LOAD,
        PASSENGERS_VIEW: MEAN_MAY_PASSENGERS_BY_HOUR_AND_LOAD,
    },
    match_key=TRIP_KEY,
)
