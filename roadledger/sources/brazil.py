"""Presets for Brazilian accident data: file and database name mappings, and reference data for ingestion."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadledger.domain import COUNT_COLUMNS, LABEL_COLUMNS
from roadledger.sources.inputs import CATALOG_ENTRIES, LABEL_FIXES
from roadledger.sources.naming import Naming
from roadledger.sources.table import Table, TableSource

# Maps field names to CSV header names, where they differ.
HEADERS = {
    "source_id": "id",
    "accident_date": "data_inversa",
    "weekday_name": "dia_semana",
    "accident_time": "horario",
    "state": "uf",
    "road": "br",
    "city": "municipio",
    "cause": "causa_acidente",
    "crash_type": "tipo_acidente",
    "severity": "classificacao_acidente",
    "day_phase": "fase_dia",
    "direction": "sentido_via",
    "weather": "condicao_metereologica",
    "lane_type": "tipo_pista",
    "land_use": "uso_solo",
    "layout": "tracado_via",
    "people": "pessoas",
    "deaths": "mortos",
    "light_injured": "feridos_leves",
    "severe_injured": "feridos_graves",
    "unharmed": "ilesos",
    "unidentified": "ignorados",
    "injured": "feridos",
    "vehicles": "veiculos",
}

# Name mapping for a normalised database built from those files. Labels and victim categories use the header names.
DATABASE_NAMING = Naming(
    tables={
        "accidents": "acidentes",
        "accident_victims": "acidente_vitima",
        "accident_layouts": "acidente_tracado_via",
        "places": "local_acidente",
        "cities": "municipio",
        "road_points": "localizacao",
    },
    columns={
        "accidents": {
            "accident_id": "id",
            "accident_date": "data",
            "place_id": "local_id",
            **{
                column: HEADERS[column]
                for column in ("accident_time", "vehicles", *LABEL_COLUMNS)
            },
        },
        "accident_victims": {
            "accident_id": "acidente_id",
            "category": "categoria",
            "quantity": "quantidade",
        },
        "accident_layouts": {"accident_id": "acidente_id", "layout": "valor"},
        "places": {
            "place_id": "id",
            "city_id": "municipio_id",
            "point_id": "localizacao_id",
        },
        "cities": {"city_id": "id", "city": "nome", "state": "uf_sigla"},
        "road_points": {"point_id": "id", "road": "rodovia_numero"},
    },
    categories={category: HEADERS[category] for category in COUNT_COLUMNS},
    catalogs={
        "state": {"table": "uf", "code": "sigla", "description": "nome"},
        "category": {
            "table": "categoria_vitima",
            "code": "categoria",
            "description": "descricao",
        },
        **{
            catalog: {"table": f"{HEADERS[catalog]}_valido", "code": "valor"}
            for catalog in (*LABEL_COLUMNS, "layout")
        },
    },
)

# Federative unit names, keyed by two-letter code.
STATE_NAMES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AM": "Amazonas",
    "AP": "Amapá",
    "BA": "Bahia",
    "CE": "Ceará",
    "DF": "Distrito Federal",
    "ES": "Espírito Santo",
    "GO": "Goiás",
    "MA": "Maranhão",
    "MG": "Minas Gerais",
    "MS": "Mato Grosso do Sul",
    "MT": "Mato Grosso",
    "PA": "Pará",
    "PB": "Paraíba",
    "PE": "Pernambuco",
    "PI": "Piauí",
    "PR": "Paraná",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RO": "Rondônia",
    "RR": "Roraima",
    "RS": "Rio Grande do Sul",
    "SC": "Santa Catarina",
    "SE": "Sergipe",
    "SP": "São Paulo",
    "TO": "Tocantins",
}

# Dashboard display names for the victim categories.
CATEGORY_NAMES = {
    "deaths": "Mortos",
    "light_injured": "Feridos leves",
    "severe_injured": "Feridos graves",
    "unharmed": "Ilesos",
    "unidentified": "Ignorados",
}

# Labels whose spelling varies by year, as (column, variant, canonical spelling).
MISSPELLINGS = (
    ("cause", "Defeito na via", "Defeito na Via"),
    ("cause", "Ingestão de álcool", "Ingestão de Álcool"),
    ("cause", "Transitar no acostamento", "Transitar no Acostamento"),
    ("cause", "Ultrapassagem indevida", "Ultrapassagem Indevida"),
    ("cause", "Velocidade incompatível", "Velocidade Incompatível"),
    ("crash_type", "Atropelamento de animal", "Atropelamento de Animal"),
    ("crash_type", "Colisão transversal", "Colisão Transversal"),
    ("crash_type", "Danos eventuais", "Danos Eventuais"),
    ("crash_type", "Derramamento de carga", "Derramamento de Carga"),
    ("day_phase", "Plena noite", "Plena Noite"),
    ("weather", "Ceu Claro", "Céu Claro"),
    ("weather", "Ignorada", "Ignorado"),
    ("weather", "Nevoeiro/neblina", "Nevoeiro/Neblina"),
)


@dataclass(frozen=True)
class BrazilianReferenceData(TableSource):
    """A source that exposes this module's reference data as the label fix and catalog tables."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Return the ``LABEL_FIXES`` or ``CATALOG_ENTRIES`` table."""
        catalogs = {"state": STATE_NAMES, "category": CATEGORY_NAMES}
        entries = [
            (catalog, *entry)
            for catalog, names in catalogs.items()
            for entry in names.items()
        ]
        rows = {LABEL_FIXES: MISSPELLINGS, CATALOG_ENTRIES: entries}[table]
        return table.of(
            self.spark, (dict(zip(table.columns, row, strict=True)) for row in rows)
        )
