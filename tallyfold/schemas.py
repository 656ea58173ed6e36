"""Input table schemas: column names and Spark types, in storage order."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

FLIGHT = {
    "id": "bigint",
    "month": "bigint",
    "day_of_month": "bigint",
    "day_of_week": "bigint",
    "op_unique_carrier": "string",
    "tail_num": "string",
    "op_carrier_fl_num": "bigint",
    "origin_airport_id": "bigint",
    "dest_airport_id": "bigint",
    "crs_dep_time": "bigint",
    "dep_time": "double",
    "dep_delay_new": "double",
    "dep_time_blk": "string",
    "crs_arr_time": "bigint",
    "arr_time": "double",
    "arr_delay_new": "double",
    "arr_time_blk": "string",
    "cancelled": "double",
    "crs_elapsed_time": "double",
    "actual_elapsed_time": "double",
    "distance": "double",
    "distance_group": "bigint",
    "carrier_delay": "double",
    "weather_delay": "double",
    "nas_delay": "double",
    "security_delay": "double",
    "late_aircraft_delay": "double",
    "year": "bigint",
}

# Natural key of a scheduled flight, stable across repeated loads.
FLIGHT_KEY = (
    "year",
    "month",
    "day_of_month",
    "op_unique_carrier",
    "op_carrier_fl_num",
    "origin_airport_id",
)

AIRCRAFT = {
    "id": "bigint",
    "manufacture_year": "bigint",
    "tail_num": "string",
    "number_of_seats": "double",
}

AIRPORT_LIST = {
    "id": "bigint",
    "origin_airport_id": "bigint",
    "display_airport_name": "string",
    "origin_city_name": "string",
    "name": "string",
}

# The daily measurements and weather-type flags that a station can report.
WEATHER_MEASURES = (
    "awnd pgtm prcp snow snwd tavg tmax tmin wdf2 wdf5 wsf2 wsf5 wt01 wt02 wt03 wt04 wt05 "
    "wt06 wt07 wt08 wt09 wesd wt10 psun tsun sn32 sx32 tobs wt11 wt18"
).split()

AIRPORT_WEATHER = {
    "id": "bigint",
    "station": "string",
    "name": "string",
    "date": "string",
    **dict.fromkeys(WEATHER_MEASURES, "double"),
}

API_REPLIES = {
    "reply_id": "bigint",
    "endpoint": "string",
    "airport_id": "bigint",
    "request_month": "string",
    "status": "int",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

OFFER_PAGES = {
    "page_id": "bigint",
    "search_id": "bigint",
    "run_date": "date",
    "job": "string",
    "page": "int",
    "html": "string",
}

LOAN = {
    "loan_id": "bigint",
    "account_id": "bigint",
    "date": "date",
    "amount": "decimal(18,2)",
    "payments": "decimal(18,2)",
    "status": "string",
    "account_district_id": "bigint",
}

DISP = {
    "disp_id": "bigint",
    "client_id": "bigint",
    "account_id": "bigint",
    "type": "string",
    "card_id": "bigint",
    "card_issued": "date",
}

BANK_CLIENT = {
    "client_id": "bigint",
    "gender": "string",
    "birth_date": "date",
    "district_id": "bigint",
    "a2": "string",
    "a3": "string",
}

SALARIES = {
    "emp_no": "bigint",
    "salary": "bigint",
    "from_date": "date",
    "to_date": "date",
}

DEPT_EMP = {
    "emp_no": "bigint",
    "dept_no": "string",
    "dept_name": "string",
    "gender": "string",
    "from_date": "date",
    "to_date": "date",
}

ACTOR_ANALYTICS = {"actor_id": "bigint", "actor_payload": "decimal(18,2)"}

TABLES = {
    "flight": FLIGHT,
    "aircraft": AIRCRAFT,
    "airport_list": AIRPORT_LIST,
    "airport_weather": AIRPORT_WEATHER,
    "api_replies": API_REPLIES,
    "offer_pages": OFFER_PAGES,
    "loan": LOAN,
    "disp": DISP,
    "bank_client": BANK_CLIENT,
    "salaries": SALARIES,
    "dept_emp": DEPT_EMP,
    "actor_analytics": ACTOR_ANALYTICS,
}

# Result type of summing a monetary column.
MONEY_TOTAL_TYPE = "decimal(28,2)"


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def without_id(columns: ColumnTypes) -> dict[str, str]:
    """Return the schema without the surrogate ``id`` column, which is assigned at load time."""
    return {name: data_type for name, data_type in columns.items() if name != "id"}
