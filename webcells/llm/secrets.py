"""Secret scan: credentials in texts, with weak parts reported only beside their counterparts.

Three patterns are reliable on their own: a secret assigned to a telling name,
an access key identifier and a long hexadecimal string. Other parts of a
credential (a user name, a random-looking string, an endpoint) are common in
harmless text. They are reported only when complementary parts lie within the
same scope, a fixed distance in the text: a secret needs an identifier, an
identifier needs a secret, an endpoint needs both.

Parts of different roles may overlap, such as a user name inside a URL, but the
same characters never serve as both identifier and secret of one credential.

The linking is an interval join of each text's parts with themselves. The
parts of one role never overlap and have a least length, so only a bounded
number of them starts or ends within a part and its scope; each part looks at
that many starts and ends in order of position. The join is exact and runs
without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webcells.llm.spans import SPANS, clear_of, find_spans, free_name, merged, overlaps, tagged

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
LEAST_ASSIGNED = 6

# Parts that count only in company.
WEAK_IDENTIFIER = (r"""(?i:user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?"""
                   r"[A-Za-z0-9@._-]{3,}")
WEAK_ENDPOINT = r"""[A-Za-z][A-Za-z0-9+]{1,15}://[^\s"'<>]{4,}"""
WEAK_SECRET = (r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[a-z])"
               r"(?=[A-Za-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}")
ANY_IDENTIFIER = f"{ACCESS}|{WEAK_IDENTIFIER}"
ROLES = {"identifier": ANY_IDENTIFIER, "secret": f"{ASSIGNED}|{WEAK_SECRET}|{HEX}", "endpoint": WEAK_ENDPOINT}
LEAST_PART = 7

SCOPE = 160
KINDS = ("assign", "access", "hex", "linked_identifier", "linked_secret", "linked_endpoint")


def _parts(text: Column) -> Column:
    """Start and end of every part, in order of position; each carries the whole part."""
    def ends(role: str, pattern: str) -> Column:
        return F.flatten(F.transform(find_spans(text, pattern), lambda m: F.transform(
            F.array(m["start"], m["end"]), lambda at: F.struct(
                at.alias("at"), m["start"].alias("start"), m["end"].alias("end"), F.lit(role).alias("role")))))

    return F.array_sort(F.concat(*[ends(role, pattern) for role, pattern in ROLES.items()]))


def _linked(ends: Column, scope: int) -> Column:
    """Parts with their complementary parts within ``scope`` characters."""
    # Starts and ends of all roles that fit in so many characters.
    most = lambda length: F.floor(length / LEAST_PART).cast("int") * 2 * len(ROLES) + 4 * len(ROLES)

    def complete(part: Column, at: Column) -> Column:
        behind = F.least(most(F.lit(scope)), at)
        around = F.slice(ends, at + 1 - behind, behind + 1 + most(part["end"] - part["start"] + scope))
        near = lambda other, role: ((other["role"] == role) & (other["start"] <= part["end"] + scope)
                                    & (part["start"] <= other["end"] + scope))
        beside = lambda role: F.exists(around, lambda other: near(other, role) & ~overlaps(part, other))
        both = F.exists(around, lambda one: near(one, "identifier") & F.exists(
            around, lambda other: near(other, "secret") & ~overlaps(one, other)))
        return (part["at"] == part["start"]) & F.when(part["role"] == "secret", beside("identifier")).when(
            part["role"] == "identifier", beside("secret")).otherwise(both)

    return F.filter(ends, complete)


def find_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE,
                 into: str = "secrets") -> DataFrame:
    """``docs`` with a sorted list of secret spans (start, rank, end, kind) in column ``into``.

    Whole texts are read. Null and empty texts have no spans, repeated rows
    get equal spans, and all other columns pass through; ``into`` replaces a
    column of that name.
    """
    body, passed = F.col(text), [c for c in docs.columns if c != into]
    named = body.contains("=") | body.contains(":")
    assigned = F.filter(find_spans(body, ASSIGNED, named), lambda m: F.length(
        F.regexp_extract(m["match"], ASSIGNED, 1)) >= LEAST_ASSIGNED)
    base = merged(tagged(assigned, "assign", 0), tagged(find_spans(body, ACCESS, body.contains("AKIA")), "access", 1),
                  tagged(find_spans(body, HEX), "hex", 2))
    base_name, parts_name = free_name(docs.columns, "base"), free_name(docs.columns, "parts")
    # Every complete credential has an identifier, so texts without one need no linking.
    identified = (named | body.contains("AKIA")) & body.rlike(ANY_IDENTIFIER)
    staged = docs.select(*passed, base.alias(base_name), F.when(identified, _parts(body)).alias(parts_name))
    found, known = _linked(F.col(parts_name), scope), F.col(base_name)
    # A part that a reliable pattern already covers is not reported again.
    fresh = clear_of(found, known)
    linked = F.transform(fresh, lambda p: F.struct(
        p["start"].alias("start"),
        F.when(p["role"] == "identifier", 3).when(p["role"] == "secret", 4).otherwise(5).alias("rank"),
        p["end"].alias("end"), F.concat(F.lit("linked_"), p["role"]).alias("kind")))
    return staged.select(*passed, merged(known, F.coalesce(linked, F.array().cast(SPANS))).alias(into))
