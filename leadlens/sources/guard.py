"""Column-level privacy rules that control which columns may be copied from an operational system."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

BLOCKED = "blocked"
RESTRICTED = "restricted"
OPEN = "open"

# Never copied. One category per line: banking, credentials, names, contact details, identity documents, street address.
BLOCKED_NAMES = frozenset("""
    accountnumber accountno bankaccount bankaccountnumber sortcode bsb iban swift cardnumber cardnum cvv cvc
    password passwd secret apikey token accesstoken refreshtoken passwordsalt
    firstname lastname surname fullname middlename contactname accountname employer employername
    email emailaddress mobile mobilenumber phone phonenumber landlinenumber
    dateofbirth dob driverslicense driverslicence passport medicare tfn
    street streetnumber streetname unitnumber addressline1 addressline2
    """.split())
# Third-party credentials, matched by suffix to cover any provider name.
BLOCKED_SUFFIXES = ("secretkey", "clientsecret")
# Device identifiers, copied only when explicitly approved.
RESTRICTED_NAMES = frozenset(
    ["ipaddress", "cookieid", "fbp", "gclid", "useragent", "deviceid"]
)


class PrivacyError(ValueError):
    """Raised when a job requests a blocked column or an unapproved restricted column."""


def _normalize_name(name: str) -> str:
    return name.lower().replace("_", "").replace(" ", "")


class ColumnGuard:
    """Classifies columns by their full name, ignoring case, underscores and spaces.

    Callers can approve restricted columns and extend the blocklist, but cannot unblock a column.
    """

    def __init__(
        self, approved: Iterable[str] = (), also_blocked: Iterable[str] = ()
    ) -> None:
        self._approved = frozenset(map(_normalize_name, approved))
        self._blocked = BLOCKED_NAMES.union(map(_normalize_name, also_blocked))

    def classify(self, name: str) -> str:
        name = _normalize_name(name)
        if name in self._blocked or name.endswith(BLOCKED_SUFFIXES):
            return BLOCKED
        return RESTRICTED if name in RESTRICTED_NAMES else OPEN

    def allows(self, name: str) -> bool:
        classification = self.classify(name)
        return classification == OPEN or (
            classification == RESTRICTED and _normalize_name(name) in self._approved
        )

    def check(self, columns: Sequence[str]) -> None:
        """Raise if `columns` is empty or has duplicate or disallowed names, listing the offending columns."""
        if not columns:
            raise ValueError("no columns are listed")
        if duplicates := [
            name
            for name, count in Counter(map(str.lower, columns)).items()
            if count > 1
        ]:
            raise ValueError(f"listed more than once: {', '.join(duplicates)}")
        if disallowed := [
            f"{name} ({self.classify(name)})"
            for name in columns
            if not self.allows(name)
        ]:
            raise PrivacyError(f"may not be copied: {', '.join(disallowed)}")

    def select(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Select `columns`, or all allowed columns by default. Column pruning keeps the others from being read."""
        if columns is None:
            columns = [name for name in df.columns if self.allows(name)]
        self.check(columns)
        return df.select([f"`{name}`" for name in columns])
