"""Declared schemas of the property, transaction, lookup, shopper and flower tables.

Sources are always read with these schemas so that types never depend on
inference (a CSV or JDBC hop would otherwise change them).
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()

# The 44 columns of the county property extract, in table order.
PARCEL_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", _L), ("parcelid", _L), ("airconditioningtypeid", _I),
    ("architecturalstyletypeid", _I), ("basementsqft", _D), ("bathroomcnt", _D),
    ("bedroomcnt", _D), ("buildingclasstypeid", _I), ("buildingqualitytypeid", _D),
    ("calculatedbathnbr", _D), ("calculatedfinishedsquarefeet", _D),
    ("finishedsquarefeet12", _D), ("fips", _I), ("fireplacecnt", _D), ("fullbathcnt", _D),
    ("garagecarcnt", _D), ("garagetotalsqft", _D), ("hashottuborspa", _S),
    ("heatingorsystemtypeid", _I), ("latitude", _D), ("longitude", _D),
    ("lotsizesquarefeet", _D), ("poolcnt", _D), ("propertycountylandusecode", _S),
    ("propertylandusetypeid", _I), ("propertyzoningdesc", _S),
    ("rawcensustractandblock", _D), ("regionidcity", _D), ("regionidcounty", _D),
    ("regionidneighborhood", _D), ("regionidzip", _D), ("roomcnt", _D), ("storytypeid", _I),
    ("typeconstructiontypeid", _I), ("unitcnt", _D), ("yearbuilt", _D),
    ("numberofstories", _D), ("structuretaxvaluedollarcnt", _D), ("taxvaluedollarcnt", _D),
    ("assessmentyear", _D), ("landtaxvaluedollarcnt", _D), ("taxamount", _D),
    ("taxdelinquencyflag", _S), ("censustractandblock", _D),
]

# The seven code lookups: (table, id column, description column).
LOOKUPS: list[tuple[str, str, str]] = [
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
]


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "parcels": _struct(PARCEL_COLUMNS),
    "parcel_txns": _struct(
        [("id", _L), ("parcelid", _L), ("logerror", _D), ("transactiondate", T.DateType())]
    ),
    "shoppers": _struct(
        [("customer_id", _L), ("gender", _S), ("age", _I), ("annual_income", _I),
         ("spending_score", _I)]
    ),
    "flowers": _struct(
        [("flower_id", _L), ("sepal_length", _D), ("sepal_width", _D), ("petal_length", _D),
         ("petal_width", _D), ("species", _S)]
    ),
}
for _table, _id, _desc in LOOKUPS:
    SCHEMAS[_table] = _struct([(_id, _I), (_desc, _S)])
