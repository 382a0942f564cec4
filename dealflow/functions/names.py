"""Normalized keys for matching companies by name or email domain."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.columns import ColumnOrName

# Public email provider domains, which don't identify a contact's employer.
PUBLIC_MAIL_HOSTS = ("freemail.example", "postbox.example", "webinbox.example")

# Placeholder values treated as a missing company name.
PLACEHOLDER_NAMES = ("", "n/a")


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(name)), " {2,}", " ")


def company_key(name: ColumnOrName) -> Column:
    """Return the normalized company name, or null if it is missing or a placeholder."""
    key = normalize_name(name)
    return F.when(~key.isin(*PLACEHOLDER_NAMES), key)


def extract_company_domain(
    email: ColumnOrName, public_domains: Sequence[str] = PUBLIC_MAIL_HOSTS
) -> Column:
    """Return the lowercase email domain, or null for public domains and addresses without exactly one ``@``."""
    domain = F.regexp_extract(F.trim(F.lower(email)), r"\A[^@]*@([^@]*)\z", 1)
    return F.when(~domain.isin("", *public_domains), domain)
