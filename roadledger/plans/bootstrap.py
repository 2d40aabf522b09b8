"""Entry points that run several jobs in sequence."""

from collections.abc import Mapping

from roadledger.plans.ingest.yearly import load_folder
from roadledger.plans.mining.job import MiningSettings, run_mining
from roadledger.plans.warehouse.loads import DEFAULT_SYSTEM, initial_load
from roadledger.plans.warehouse.star import StoredStar
from roadledger.plans.warehouse.summary import LoadSummary
from roadledger.plans.warehouse.tables import FACTS
from roadledger.sources.store import Store
from roadledger.sources.table import TableSource

FILE_SOURCE_SYSTEM = "files"


def bootstrap(
    source: TableSource,
    store: Store,
    settings: MiningSettings,
    source_system: str = DEFAULT_SYSTEM,
) -> bool:
    """Run the initial load and then the mining job if the fact table is empty. Return whether they ran.

    If facts already exist, nothing is written, not even a lock, so this is safe to call on every startup.
    """
    store.refresh()
    if not store.read(FACTS).isEmpty():
        return False
    with store.run():
        if store.holds(FACTS):
            return False
        initial_load(source, store, source_system)
        run_mining(StoredStar(store), store, settings)
    return True


def load_files_to_warehouse(
    input_dir: str,
    lookup_source: TableSource,
    source_store: Store,
    warehouse: Store,
    source_system: str = FILE_SOURCE_SYSTEM,
    pattern: str = "*.csv",
    headers: Mapping[str, str] | None = None,
) -> LoadSummary:
    """Ingest the CSV files in ``input_dir`` into ``source_store`` year by year, then load ``warehouse`` from it.

    Rerunning after an interruption resumes from the first uncommitted year.
    """
    load_folder(
        input_dir, lookup_source, source_store, pattern=pattern, headers=headers
    )
    return initial_load(source_store, warehouse, source_system)
