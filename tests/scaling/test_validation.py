"""Keys and references checked on blocks of ids."""

from unittest import mock

import pytest

from roadledger.operators import constraints
from roadledger.sources.table import Table

PARENTS = Table("parents", {"id": "bigint"}, key=("id",))
CHILDREN = Table(
    "children",
    {"id": "bigint", "kind": "string"},
    key=("id", "kind"),
    references={"id": PARENTS},
)


def test_values_are_counted_one_by_one_only_after_a_fault(spark, store):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1, None]
    checks = constraints.declared_foreign_keys([CHILDREN])
    store.replace(PARENTS, PARENTS.of(spark, ({"id": each} for each in ids)))
    store.replace(
        CHILDREN,
        CHILDREN.of(
            spark, ({"id": each, "kind": kind} for each in ids for kind in "ab")
        ),
    )
    with mock.patch.multiple(constraints, count_repeated_keys=None, count_orphans=None):
        constraints.validate_constraints(store, [PARENTS, CHILDREN], checks)
    store.append(
        CHILDREN,
        CHILDREN.of(spark, ({"id": each, "kind": "a"} for each in (63, -2, 127))),
    )
    with pytest.raises(
        constraints.IntegrityError,
        match=r"\(id\): 2 rows without.*\(id, kind\): 1 repeated",
    ):
        constraints.validate_constraints(store, [PARENTS, CHILDREN], checks)
    assert sorted(
        row.bad_value for row in constraints.list_orphans(store, checks).collect()
    ) == ["-2", "127"]
