"""Identity resolution for customer accounts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, translate, trim

from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join, union_all
from starmart.sources.source import Source
from starmart.storage.scratch import Scratch


def resolve_identities(source: Source, max_people_per_contact: int = 10) -> DataFrame:
    """Return each customer with the minimum customer id and the size of its group of linked accounts.

    Accounts are linked transitively by a shared person, store, e-mail address or phone number.
    A contact shared by more than `max_people_per_contact` people is ignored as a placeholder.
    """
    scratch = Scratch(source.spark)
    accounts = source.latest("salescustomer").selectExpr(
        "customerid as customer_id", "personid", "storeid"
    )
    # A person's accounts are already linked, so contact matching needs only one account per person.
    primary_accounts = accounts.groupBy("personid").agg(
        F.min("customer_id").alias("customer_id")
    )
    contacts = lookup_join(
        _shared_contacts(source, max_people_per_contact), primary_accounts, "personid"
    ).drop("personid")
    owners = accounts.selectExpr(
        "customer_id",
        "stack(2, 'person', string(personid), 'store', string(storeid)) as (kind, value)",
    )
    match_keys = scratch.keep(union_all([owners, contacts]).dropna())
    # Link accounts that share a match key to their minimum id, which takes only one edge per account.
    min_ids = match_keys.groupBy("kind", "value").agg(
        F.min("customer_id").alias("lowest")
    )
    roots = connected_components(
        lookup_join(match_keys, min_ids, ["kind", "value"]).select(
            "customer_id", "lowest"
        ),
        scratch,
    )

    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    account_groups = accounts.join(
        roots.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).selectExpr("customer_id", "coalesce(root, customer_id) as group_id")
    return lookup_join(account_groups, group_sizes, "group_id", "left").fillna(
        {"group_size": 1}
    )


def _shared_contacts(source: Source, max_people_per_contact: int) -> DataFrame:
    """Return contacts shared by several people, after trimming spaces and lowercasing ASCII in e-mail addresses."""
    contacts = (
        source.rows("personcontact")
        .select(
            col("businessentityid").alias("personid"),
            translate(trim("emailaddress"), ascii_uppercase, ascii_lowercase).alias(
                "email"
            ),
            trim("phonenumber").alias("phone"),
        )
        .unpivot("personid", ["email", "phone"], "kind", "value")
        .filter("value != ''")
        .distinct()
    )
    shared_values = (
        contacts.groupBy("kind", "value")
        .count()
        .filter(col("count").between(2, max_people_per_contact))
    )
    return lookup_join(contacts, shared_values, ["kind", "value"], "left_semi")
