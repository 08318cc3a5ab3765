"""Schemas of the twelve source tables. Each table's first column is its id."""

from starmart.functions.money import MONEY_TYPE
from starmart.storage.schema import TableSpec, fields

MODIFIED = "modifieddate"
EXTRACT_DAY = "extractdate"

_ID = "bigint"
_TEXT = "string"
_TIME = "timestamp_ntz"


def _snapshot_table(table: str, /, **column_types: str) -> TableSpec:
    """Build the spec for a static table with no modification timestamps or history."""
    return TableSpec(table, fields(**column_types), id=next(iter(column_types)))


def _history_table(table: str, /, **column_types: str) -> TableSpec:
    """Build the spec for a table with a row version for each extract in which an id was new or changed."""
    return _snapshot_table(
        table, **column_types, **{MODIFIED: _TIME, EXTRACT_DAY: "date"}
    )


_TABLES = (
    _history_table(
        "salesorderdetail",
        salesorderdetailid=_ID,
        salesorderid=_ID,
        orderqty="int",
        productid=_ID,
        specialofferid=_ID,
        unitprice=MONEY_TYPE,
        unitpricediscount=MONEY_TYPE,
    ),
    _history_table(
        "salesorderheader",
        salesorderid=_ID,
        orderdate=_TIME,
        customerid=_ID,
        salespersonid=_ID,
        territoryid=_ID,
        subtotal=MONEY_TYPE,
        taxamt=MONEY_TYPE,
        freight=MONEY_TYPE,
    ),
    _history_table(
        "product",
        productid=_ID,
        name=_TEXT,
        productnumber=_TEXT,
        color=_TEXT,
        size=_TEXT,
        weight=MONEY_TYPE,
        listprice=MONEY_TYPE,
        standardcost=MONEY_TYPE,
        **{"class": _TEXT},
        productline=_TEXT,
        sellstartdate=_TIME,
        sellenddate=_TIME,
        productsubcategoryid=_ID,
    ),
    _history_table(
        "salescustomer", customerid=_ID, personid=_ID, storeid=_ID, territoryid=_ID
    ),
    _history_table("person", businessentityid=_ID, firstname=_TEXT, lastname=_TEXT),
    _history_table("store", businessentityid=_ID, name=_TEXT),
    _history_table(
        "salesperson",
        businessentityid=_ID,
        territoryid=_ID,
        salesquota=MONEY_TYPE,
        bonus=MONEY_TYPE,
        commissionpct=MONEY_TYPE,
        isemployee="boolean",
        jobtitle=_TEXT,
    ),
    _history_table(
        "salesterritory",
        territoryid=_ID,
        name=_TEXT,
        countryregioncode=_TEXT,
        territorygroup=_TEXT,
    ),
    _history_table(
        "specialoffer",
        specialofferid=_ID,
        description=_TEXT,
        discountpct=MONEY_TYPE,
        type=_TEXT,
        category=_TEXT,
        startdate=_TIME,
        enddate=_TIME,
        minqty="int",
        maxqty="int",
    ),
    _snapshot_table(
        "productsubcategory",
        productsubcategoryid=_ID,
        productcategoryid=_ID,
        name=_TEXT,
        categoryname=_TEXT,
    ),
    _snapshot_table(
        "personcontact", businessentityid=_ID, emailaddress=_TEXT, phonenumber=_TEXT
    ),
    _snapshot_table(
        "entityaddress",
        businessentityid=_ID,
        addressid=_ID,
        city=_TEXT,
        postalcode=_TEXT,
        stateprovinceid=_ID,
        statename=_TEXT,
    ),
)

SOURCE_TABLES = {spec.name: spec for spec in _TABLES}
HISTORY_TABLES = tuple(spec.name for spec in _TABLES if EXTRACT_DAY in spec.columns)

# An archive may also contain tombstones for ids that an extract found missing from these tables.
DELETION_TABLES = {
    "salesorderdetail": "linedeletion",
    "salesorderheader": "orderdeletion",
}
ARCHIVED_TABLES = SOURCE_TABLES | {
    name: _snapshot_table(name, **{SOURCE_TABLES[table].id: _ID, EXTRACT_DAY: "date"})
    for table, name in DELETION_TABLES.items()
}
