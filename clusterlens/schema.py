"""Declared layout of the cluster inventory: columns, types, limits, keys and references.

Everything that audits, loaders and set-based changes need to know about the tables lives here as
data, so that each job is driven by one table specification instead of hand-written per-table code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    limit: int | None = None  # declared maximum length in characters, for strings
    fixed_width: bool = False  # CHAR(n): trailing blanks are insignificant
    required: bool = True


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


@dataclass(frozen=True)
class Reference:
    """A foreign key: child columns naming the key columns of a parent table."""

    label: str
    child: str
    child_cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]
    on_delete: str  # RESTRICT, CASCADE or SET NULL
    child_filter: str | None = field(default=None)  # SQL predicate restricting the child rows


S = T.StringType()
SHORT = T.ShortType()
INT = T.IntegerType()
LONG = T.LongType()
TS = T.TimestampType()


def _name(n: str, required: bool = True) -> Column:
    return Column(n, S, 64, required=required)


TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        Table(
            "developers",
            (_name("username"), Column("password", S, 60, fixed_width=True), _name("anzianita")),
            ("username",),
        ),
        Table(
            "servizi",
            (_name("nome"), _name("immagine"), Column("num_repliche", SHORT), _name("username_developer")),
            ("nome",),
        ),
        Table(
            "deployments",
            (
                _name("nome"),
                _name("esito"),
                _name("ambiente"),
                Column("num_servizi", SHORT),
                _name("username_developer"),
                _name("nome_versione_precedente", required=False),
                _name("ambiente_versione_precedente", required=False),
            ),
            ("nome", "ambiente"),
        ),
        Table(
            "servizi_deployed",
            (_name("nome_servizio"), _name("nome_deployment"), _name("ambiente_deployment")),
            ("nome_servizio", "nome_deployment", "ambiente_deployment"),
        ),
        Table(
            "nodi",
            (
                _name("hostname"),
                Column("indirizzo_ip", S, 15),
                _name("stato"),
                _name("sistema_operativo"),
                _name("username_admin"),
            ),
            ("hostname",),
        ),
        Table(
            "containers",
            (_name("nome"), _name("stato"), _name("hostname_nodo"), _name("nome_servizio")),
            ("nome", "nome_servizio"),
        ),
        Table(
            "volumi_locali",
            (_name("nome"), Column("dimensione", INT), Column("path_fisico", S, 255), _name("hostname_nodo")),
            ("nome",),
        ),
        Table(
            "volumi_globali",
            (
                _name("nome"),
                Column("dimensione", INT),
                Column("path_fisico", S, 255),
                Column("indirizzo_ip_server", S, 15),
            ),
            ("nome",),
        ),
        Table(
            "volumi_distribuiti",
            (_name("nome"), Column("dimensione", INT), Column("path_fisico", S, 255)),
            ("nome",),
        ),
        Table(
            "allocazioni_distribuite",
            (_name("hostname_nodo"), _name("nome_volume")),
            ("hostname_nodo", "nome_volume"),
        ),
        Table(
            "montaggi",
            (
                Column("path_montaggio", S, 255),
                Column("permessi", S, 3, fixed_width=True),
                _name("container_nome"),
                _name("container_nome_servizio"),
                _name("nome_volume"),
                Column("tipo_volume", S, None),
            ),
            ("tipo_volume", "container_nome", "container_nome_servizio", "nome_volume"),
        ),
        Table(
            "container_changes",
            (
                Column("change_id", LONG),
                Column("op", S, None),
                Column("nome", S, None),
                Column("nome_servizio", S, None),
                Column("stato", S, None, required=False),
                Column("hostname_nodo", S, None, required=False),
                Column("seq", LONG),
                Column("changed_at", TS),
                Column("received_at", TS),
            ),
            ("change_id",),
        ),
    ]
}

# The eleven tables of the store itself; the change feed is an input, not part of the store.
INVENTORY = [t for t in TABLES if t != "container_changes"]

# Volume kinds: the word stored in montaggi.tipo_volume and the table holding that kind.
VOLUME_KINDS = {"locale": "volumi_locali", "globale": "volumi_globali", "distribuito": "volumi_distribuiti"}

CONTAINER_KEY = ("container_nome", "container_nome_servizio")
DEPLOYMENT_KEY = ("nome", "ambiente")
PREVIOUS_VERSION = ("nome_versione_precedente", "ambiente_versione_precedente")

REFERENCES: list[Reference] = [
    Reference("servizi.username_developer", "servizi", ("username_developer",), "developers", ("username",), "RESTRICT"),
    Reference(
        "deployments.username_developer", "deployments", ("username_developer",), "developers", ("username",), "RESTRICT"
    ),
    Reference(
        "deployments.nome_versione_precedente", "deployments", PREVIOUS_VERSION, "deployments", DEPLOYMENT_KEY, "SET NULL"
    ),
    Reference("servizi_deployed.nome_servizio", "servizi_deployed", ("nome_servizio",), "servizi", ("nome",), "CASCADE"),
    Reference(
        "servizi_deployed.nome_deployment",
        "servizi_deployed",
        ("nome_deployment", "ambiente_deployment"),
        "deployments",
        DEPLOYMENT_KEY,
        "CASCADE",
    ),
    Reference("containers.nome_servizio", "containers", ("nome_servizio",), "servizi", ("nome",), "CASCADE"),
    Reference("containers.hostname_nodo", "containers", ("hostname_nodo",), "nodi", ("hostname",), "RESTRICT"),
    Reference("volumi_locali.hostname_nodo", "volumi_locali", ("hostname_nodo",), "nodi", ("hostname",), "CASCADE"),
    Reference(
        "allocazioni_distribuite.hostname_nodo",
        "allocazioni_distribuite",
        ("hostname_nodo",),
        "nodi",
        ("hostname",),
        "CASCADE",
    ),
    Reference(
        "allocazioni_distribuite.nome_volume",
        "allocazioni_distribuite",
        ("nome_volume",),
        "volumi_distribuiti",
        ("nome",),
        "CASCADE",
    ),
    Reference(
        "montaggi.container_nome", "montaggi", CONTAINER_KEY, "containers", ("nome", "nome_servizio"), "CASCADE"
    ),
]

# Default value domains of the enumerated columns, as stored (exact words).
NODE_STATES = ["Ready", "Down", "Drain"]
CONTAINER_STATES = ["running", "created", "paused", "dead"]
ENVIRONMENTS = ["sviluppo", "test", "produzione"]
OUTCOMES = ["success", "running", "failed"]
PERMISSION_PATTERN = r"^[r-][w-][x-]\z"

# The six permission strings the generators draw from, equally likely.
GENERATED_PERMISSIONS = ["r--", "rwx", "-w-", "--x", "rw-", "-wx"]

SHORT_MAX = 32767
