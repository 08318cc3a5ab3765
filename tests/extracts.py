"""Builders for small extract archives. All names, contacts and amounts are synthetic test data."""

import os
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.catalog import ARCHIVED_TABLES
from starmart.sources.source import table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,4)": pa.decimal128(19, 4),
}
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(19,4)": Decimal,
}


def write_table(path, table, rows):
    """Write rows to a single Parquet file. Dates, timestamps and decimals may be strings; omitted columns are null."""

    def build_column(field):
        parse = _PARSERS.get(field.type)
        values = [row.get(field.name) for row in rows]
        return pa.array(
            [parse(str(v)) if parse and v is not None else v for v in values],
            _ARROW_TYPES[field.type],
        )

    pq.write_table(
        pa.table(
            {field.name: build_column(field) for field in ARCHIVED_TABLES[table].fields}
        ),
        path,
    )


def write_extracts(folder, **tables):
    for table in ARCHIVED_TABLES:
        write_table(table_path(folder, table), table, tables.get(table, []))
    return str(folder)


class ExtractArchive:
    """An extract directory whose streaming tables start empty and receive files incrementally."""

    def __init__(self, folder, tables, streaming_tables):
        folder.mkdir()
        self.folder = write_extracts(folder, **tables)
        self._numbers = count()
        for table in streaming_tables:
            os.remove(table_path(folder, table))
            os.mkdir(table_path(folder, table))
            self.deliver(table, [])

    def deliver(self, table, rows):
        write_table(
            f"{table_path(self.folder, table)}/{next(self._numbers)}.parquet",
            table,
            rows,
        )


def make_source_row(day="2025-01-02", **columns):
    """Build a source row extracted on `day`. `modifieddate` defaults to the previous day."""
    return {
        "extractdate": day,
        "modifieddate": date.fromisoformat(day) - timedelta(days=1),
        **columns,
    }


def make_order_line(line_id, order_id=1, **columns):
    defaults = {"orderqty": 1, "productid": 1, "unitprice": 100, "unitpricediscount": 0}
    return make_source_row(
        salesorderdetailid=line_id, salesorderid=order_id, **defaults | columns
    )


def order(order_id=1, **columns):
    return make_source_row(
        salesorderid=order_id, **{"orderdate": "2025-01-01", "customerid": 1} | columns
    )


def product(product_id=1, **columns):
    return make_source_row(
        productid=product_id,
        **{"name": f"Product {product_id}", "standardcost": 60} | columns,
    )


def make_customer(customer_id=1, **columns):
    return make_source_row(customerid=customer_id, **columns)


def generate_dirty_tables(seed):
    """Generate random source tables with frequent data quality issues and extract dates near the scheduled runs."""
    rng = random.Random(seed)
    extract_dates = [
        date(2025, 4, 1) + timedelta(days=n)
        for n in (0, 1, 9, 20, 29, 30, 31, 40, 52, 60, 61, 62, 75, 90, 91, 92)
    ]

    def make_sampler(*values):
        return lambda: None if rng.random() < 0.06 else rng.choice(values)

    def sample_modified_date(day):
        age_hours = rng.choice([1, 1, 1, 2, 2, 3, 12, 24, 24, 24 * 45, -5])
        modified_at = datetime.combine(day, time()) - timedelta(hours=age_hours)
        return rng.choices([modified_at, None, datetime(1900, 1, 1)], [45, 3, 1])[0]

    def generate_history(table, ids, start_early=False, **samplers):
        rows = []
        for id_ in ids:
            row = {ARCHIVED_TABLES[table].id: id_} | {
                name: sampler() for name, sampler in samplers.items()
            }
            start_dates = (
                extract_dates[:3]
                if start_early and rng.random() < 0.75
                else extract_dates
            )
            for day in sorted(
                {
                    rng.choice(start_dates),
                    *rng.sample(extract_dates, rng.choice([0, 0, 1, 2, 5])),
                }
            ):
                updates = {
                    name: sampler()
                    for name, sampler in samplers.items()
                    if rng.random() < 0.25
                }
                row = (
                    row
                    | updates
                    | {"modifieddate": sample_modified_date(day), "extractdate": day}
                )
                rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
        return rng.sample(rows, len(rows))

    text = make_sampler(
        "Ana",
        "ana",
        "Ana ",
        "Zoë",
        "Zoë",
        "",
        "a\tb\n\\n\\N\r",
        '"q"',
        "😀",
        "ｚ",
        "Lima",
        "x" * 101,
    )
    short_text = make_sampler("S", "007", "", " M ", "😀" * 10, "x" * 11)
    amount = make_sampler(
        "0", "0.0001", "1.2345", "19.99", "19.99", "333.3333", "4200.005", "-7.5"
    )
    order_dates = [
        datetime(2022, 11, 30, 23, 59) + timedelta(days=rng.randrange(946))
        for _ in range(60)
    ]
    boundary_dates = [
        datetime(2024, 7, 1),
        datetime(2024, 9, 29, 2, 30),
        datetime(2025, 1, 1),
        datetime(2025, 7, 1),
    ]
    timestamp = make_sampler(
        *order_dates,
        *boundary_dates,
        *(datetime.combine(day, time()) for day in extract_dates),
    )
    territory = make_sampler(*range(1, 8))
    base_line_id = 2**40

    return {
        "salesorderdetail": generate_history(
            "salesorderdetail",
            range(base_line_id, base_line_id + 700),
            salesorderid=make_sampler(*range(1, 155), *[1] * 50),
            orderqty=make_sampler(1, 1, 2, 3, 17, 0, -2),
            productid=make_sampler(*range(1, 27), *[1] * 10),
            specialofferid=make_sampler(*range(1, 9)),
            unitprice=amount,
            unitpricediscount=make_sampler(
                "0", "0", "0.05", "0.0333", "0.5001", "1", "1.5", "-0.1"
            ),
        ),
        "salesorderheader": generate_history(
            "salesorderheader",
            range(1, 151),
            start_early=True,
            orderdate=timestamp,
            customerid=make_sampler(*range(1, 43)),
            salespersonid=make_sampler(*range(1, 11)),
            territoryid=territory,
            subtotal=amount,
            taxamt=amount,
            freight=amount,
        ),
        "product": generate_history(
            "product",
            range(1, 26),
            start_early=True,
            name=text,
            productnumber=text,
            color=short_text,
            size=short_text,
            weight=make_sampler("1.5", "999999.9999", "1000000", "-1000000"),
            listprice=amount,
            standardcost=amount,
            productline=short_text,
            sellstartdate=timestamp,
            sellenddate=timestamp,
            productsubcategoryid=make_sampler(*range(1, 13)),
            **{"class": short_text},
        ),
        "salescustomer": generate_history(
            "salescustomer",
            range(1, 41),
            start_early=True,
            personid=make_sampler(*range(1, 45), *[None] * 9),
            storeid=make_sampler(*range(50, 57), *[None] * 20),
            territoryid=territory,
        ),
        "person": generate_history(
            "person", range(2, 41), start_early=True, firstname=text, lastname=text
        ),
        "store": generate_history("store", range(50, 56), name=text),
        "salesperson": generate_history(
            "salesperson",
            range(1, 10),
            start_early=True,
            territoryid=territory,
            salesquota=amount,
            bonus=amount,
            commissionpct=make_sampler("0.015", "9.9999", "12"),
            isemployee=make_sampler(True, True, True, False),
            jobtitle=text,
        ),
        "salesterritory": generate_history(
            "salesterritory",
            range(1, 7),
            start_early=True,
            name=text,
            countryregioncode=short_text,
            territorygroup=text,
        ),
        "specialoffer": generate_history(
            "specialoffer",
            range(1, 8),
            start_early=True,
            description=text,
            discountpct=make_sampler("0", "0.05", "0.0333", "10"),
            type=text,
            category=short_text,
            startdate=timestamp,
            enddate=timestamp,
            minqty=make_sampler(0, 2),
            maxqty=make_sampler(3, None),
        ),
        "productsubcategory": [
            {"productsubcategoryid": n, "name": text(), "categoryname": short_text()}
            for n in range(1, 12)
        ],
        "personcontact": [
            {
                "businessentityid": rng.randrange(1, 45),
                "emailaddress": rng.choice(
                    [
                        None,
                        "",
                        f" M{n % 50}@example.com",
                        f"m{n % 50}@example.com",
                        "É@x",
                        "é@x",
                    ]
                ),
                "phonenumber": rng.choice(
                    [None, None, " ", "000", f"555-{n % 70}", "5" * 26]
                ),
            }
            for n in range(80)
        ],
        "entityaddress": [
            {
                "businessentityid": rng.randrange(1, 60),
                "addressid": n,
                "city": text(),
                "postalcode": short_text(),
                "statename": text(),
            }
            for n in range(70)
        ]
        * 2,
        "linedeletion": [
            {
                "salesorderdetailid": base_line_id + rng.randrange(720),
                "extractdate": rng.choice(extract_dates),
            }
            for _ in range(200)
        ]
        * 2,
        "orderdeletion": [
            {
                "salesorderid": rng.randrange(1, 160),
                "extractdate": rng.choice(extract_dates),
            }
            for _ in range(60)
        ],
    }
