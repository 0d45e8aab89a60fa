"""Fixed schemas of the inputs and the column order of the country-year panel.

Every field is nullable: text inputs can hold blank or malformed cells, and a
bad cell must become NULL instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("observation", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obstime", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
READINGS_COLUMNS = [f.name for f in READINGS.fields]

COUNTRY_CODES = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("country", T.StringType())]
)

# Emission measures in the order of the source file ("n20" is spelled with a zero).
EMISSION_MEASURES = [
    "tot_ghg_ex_lucf",
    "tot_ghg_in_lucf",
    "tot_co2_ex_lucf",
    "tot_ch4_ex_lucf",
    "tot_n20_ex_lucf",
    "tot_fgas_ex_lucf",
    "tot_co2_in_lucf",
    "tot_ch4_in_lucf",
    "tot_n20_in_lucf",
    "energy",
    "industrial_process",
    "agriculture",
    "waste",
    "lucf",
    "bunker_fuel",
    "energy_electricity_heat",
    "energy_manufacturing_construction",
    "energy_transportation",
    "energy_ofc",
    "energy_fugitive_emissions",
]

# The same measures in the order the panel presents them: gases paired ex/in, then sectors.
PANEL_MEASURES = [
    "tot_ghg_ex_lucf",
    "tot_ghg_in_lucf",
    "tot_co2_ex_lucf",
    "tot_co2_in_lucf",
    "tot_ch4_ex_lucf",
    "tot_ch4_in_lucf",
    "tot_n20_ex_lucf",
    "tot_n20_in_lucf",
    "tot_fgas_ex_lucf",
    "energy",
    "industrial_process",
    "agriculture",
    "waste",
    "lucf",
    "bunker_fuel",
    "energy_electricity_heat",
    "energy_manufacturing_construction",
    "energy_transportation",
    "energy_ofc",
    "energy_fugitive_emissions",
]

# The nine greenhouse-gas totals analysed per gas.
GAS_TOTALS = [m for m in PANEL_MEASURES if m.startswith("tot_")]

# Main emitting sectors whose shares of the total are reported.
MAIN_SECTORS = ["energy", "industrial_process", "agriculture", "waste"]

EMISSIONS = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("year", T.StringType())]
    + [T.StructField(m, T.FloatType()) for m in EMISSION_MEASURES]
)

VEHICLE_YEARS = list(range(2005, 2016))

VEHICLES = T.StructType(
    [T.StructField("COUNTRY", T.StringType())]
    + [T.StructField(f"Y{y}", T.IntegerType()) for y in VEHICLE_YEARS]
    + [
        T.StructField("MotorizationRate2014", T.StringType()),
        T.StructField("MotorizationRate2015", T.StringType()),
    ]
)

GLACIERS = T.StructType(
    [
        T.StructField("RGIId", T.StringType()),
        T.StructField("GLIMSId", T.StringType()),
        T.StructField("BgnDate", T.StringType()),
        T.StructField("EndDate", T.StringType()),
        T.StructField("CenLon", T.FloatType()),
        T.StructField("CenLat", T.FloatType()),
        T.StructField("O1Region", T.IntegerType()),
        T.StructField("O2Region", T.StringType()),
        T.StructField("Area", T.FloatType()),
        T.StructField("Zmin", T.IntegerType()),
        T.StructField("Zmax", T.IntegerType()),
        T.StructField("Zmed", T.IntegerType()),
        T.StructField("Slope", T.FloatType()),
        T.StructField("Aspect", T.IntegerType()),
        T.StructField("Lmax", T.IntegerType()),
        T.StructField("Status", T.IntegerType()),
        T.StructField("Connect", T.IntegerType()),
        T.StructField("Form", T.IntegerType()),
        T.StructField("TermType", T.IntegerType()),
        T.StructField("Surging", T.IntegerType()),
        T.StructField("Linkages", T.IntegerType()),
        T.StructField("Name", T.StringType()),
    ]
)
GLACIER_COLUMNS = [f.name for f in GLACIERS.fields]

GLIMS = T.StructType(
    [
        T.StructField("anlys_id", T.LongType()),
        T.StructField("glac_id", T.StringType()),
        T.StructField("glac_name", T.StringType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("src_date", T.StringType()),
        T.StructField("cen_lon", T.DoubleType()),
        T.StructField("cen_lat", T.DoubleType()),
    ]
)

PLACES = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

STATION_LINES = T.StructType([T.StructField("line", T.StringType())])

# Country-year panel: keys, the two temperature means, the 20 measures, vehicles in use.
PANEL = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("tmax_avg", T.DoubleType()),
        T.StructField("tmin_avg", T.DoubleType()),
    ]
    + [T.StructField(m, T.FloatType()) for m in PANEL_MEASURES]
    + [T.StructField("cars_in_use", T.IntegerType())]
)
PANEL_COLUMNS = [f.name for f in PANEL.fields]
PANEL_KEYS = ["country", "year"]

# Source tables by the name they are stored under in a data folder.
TABLES = {
    "readings": READINGS,
    "country_codes": COUNTRY_CODES,
    "emissions": EMISSIONS,
    "vehicles": VEHICLES,
    "glaciers": GLACIERS,
    "glims": GLIMS,
    "places": PLACES,
    "station_lines": STATION_LINES,
}
