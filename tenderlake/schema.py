"""Definitions of the 41 notice fields and the table schemas derived from them."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto
from itertools import groupby

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "numero_controle"
TEXT = "objeto_compra"
LABEL = "segmento_mei"
PUBLISHED = "data_publicacao"
DEADLINE = "data_encerramento_proposta"
ESTIMATE = "valor_total_estimado"
AWARD = "valor_total_homologado"
STATUS = "situacao_compra_id"
METHOD = "modalidade_id"
AGENCY = "orgao_entidade.cnpj"
STATE = "unidade_orgao.uf_sigla"
TOWN = "unidade_orgao.municipio_nome"

# Table partition column.
MONTH = "month"


class FieldKind(Enum):
    """Logical field type, which determines how a raw value is converted for storage."""

    TEXT = auto()
    DATE_TEXT = auto()
    INTEGER = auto()
    AMOUNT = auto()
    FLAG = auto()


STORED_TYPES = {
    FieldKind.TEXT: StringType(),
    FieldKind.DATE_TEXT: StringType(),
    FieldKind.INTEGER: LongType(),
    FieldKind.AMOUNT: DoubleType(),
    FieldKind.FLAG: BooleanType(),
}


@dataclass(frozen=True)
class Field:
    """A notice field, with its dotted paths in the table and in the source JSON."""

    path: str
    json_path: str
    kind: FieldKind

    @property
    def raw_path(self) -> str:
        """The path in raw records, which use lowercased JSON field names."""
        return self.json_path.lower()

    @property
    def flat_name(self) -> str:
        return self.path.replace(".", "_")

    @property
    def is_list(self) -> bool:
        """Whether the source path traverses an array."""
        return "[]" in self.json_path


# Mapping between table columns and source fields, in table column order.
FIELDS = (
    Field("numero_controle", "numeroControle", FieldKind.TEXT),
    Field("ano_compra", "anoCompra", FieldKind.INTEGER),
    Field("sequencial_compra", "sequencialCompra", FieldKind.INTEGER),
    Field("numero_compra", "numeroCompra", FieldKind.TEXT),
    Field("processo", "processo", FieldKind.TEXT),
    Field("objeto_compra", "objetoCompra", FieldKind.TEXT),
    Field("valor_total_estimado", "valorTotalEstimado", FieldKind.AMOUNT),
    Field("valor_total_homologado", "valorTotalHomologado", FieldKind.AMOUNT),
    Field("modalidade_id", "modalidadeId", FieldKind.INTEGER),
    Field("modalidade_nome", "modalidadeNome", FieldKind.TEXT),
    Field("modo_disputa_id", "modoDisputaId", FieldKind.INTEGER),
    Field("modo_disputa_nome", "modoDisputaNome", FieldKind.TEXT),
    Field("situacao_compra_id", "situacaoCompraId", FieldKind.INTEGER),
    Field("situacao_compra_nome", "situacaoCompraNome", FieldKind.TEXT),
    Field(
        "tipo_instrumento_codigo",
        "tipoInstrumentoConvocatorioCodigo",
        FieldKind.INTEGER,
    ),
    Field("tipo_instrumento_nome", "tipoInstrumentoConvocatorioNome", FieldKind.TEXT),
    Field("data_inclusao", "dataInclusao", FieldKind.DATE_TEXT),
    Field("data_publicacao", "dataPublicacao", FieldKind.DATE_TEXT),
    Field("data_atualizacao", "dataAtualizacao", FieldKind.DATE_TEXT),
    Field("data_atualizacao_global", "dataAtualizacaoGlobal", FieldKind.DATE_TEXT),
    Field("data_abertura_proposta", "dataAberturaProposta", FieldKind.DATE_TEXT),
    Field(
        "data_encerramento_proposta", "dataEncerramentoProposta", FieldKind.DATE_TEXT
    ),
    Field("link_sistema_origem", "linkSistemaOrigem", FieldKind.TEXT),
    Field("link_processo_eletronico", "linkProcessoEletronico", FieldKind.TEXT),
    Field("informacao_complementar", "informacaoComplementar", FieldKind.TEXT),
    Field("justificativa_presencial", "justificativaPresencial", FieldKind.TEXT),
    Field("usuario_nome", "usuarioNome", FieldKind.TEXT),
    Field("srp", "srp", FieldKind.FLAG),
    Field("orgao_entidade.cnpj", "orgaoEntidade.cnpj", FieldKind.TEXT),
    Field("orgao_entidade.razao_social", "orgaoEntidade.razaoSocial", FieldKind.TEXT),
    Field("orgao_entidade.poder_id", "orgaoEntidade.poderId", FieldKind.TEXT),
    Field("orgao_entidade.esfera_id", "orgaoEntidade.esferaId", FieldKind.TEXT),
    Field("unidade_orgao.uf_nome", "unidadeOrgao.ufNome", FieldKind.TEXT),
    Field("unidade_orgao.uf_sigla", "unidadeOrgao.ufSigla", FieldKind.TEXT),
    Field("unidade_orgao.codigo_unidade", "unidadeOrgao.codigoUnidade", FieldKind.TEXT),
    Field("unidade_orgao.municipio_nome", "unidadeOrgao.municipioNome", FieldKind.TEXT),
    Field("unidade_orgao.nome_unidade", "unidadeOrgao.nomeUnidade", FieldKind.TEXT),
    Field("unidade_orgao.codigo_ibge", "unidadeOrgao.codigoIbge", FieldKind.TEXT),
    Field("amparo_legal.codigo", "amparoLegal.codigo", FieldKind.INTEGER),
    Field("amparo_legal.nome", "amparoLegal.nome", FieldKind.TEXT),
    Field("amparo_legal.descricao", "amparoLegal.descricao", FieldKind.TEXT),
)


def build_struct(**columns: DataType) -> StructType:
    """Build a struct type with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Recursively merge two schemas into a nullable one. Shared fields must have the same type."""
    columns = {column.name: column.dataType for column in schema.toNullable()}
    for column in other.toNullable():
        existing_type = columns.setdefault(column.name, column.dataType)
        if isinstance(existing_type, StructType) and isinstance(
            column.dataType, StructType
        ):
            columns[column.name] = merge_schemas(existing_type, column.dataType)
        elif existing_type != column.dataType:
            raise ValueError(
                f"{column.name} is stored as {existing_type.simpleString()} already"
            )
    return build_struct(**columns)


def _build_notice_columns(
    get_path: Callable[[Field], str], get_type: Callable[[Field], DataType]
) -> dict[str, DataType]:
    columns = {}
    for name, fields in groupby(
        FIELDS, key=lambda field: get_path(field).partition(".")[0]
    ):
        subfields = {
            get_path(field).partition(".")[2]: get_type(field) for field in fields
        }
        columns[name] = subfields[""] if "" in subfields else build_struct(**subfields)
    return columns


_STORED_COLUMN_TYPES = _build_notice_columns(
    lambda field: field.path, lambda field: STORED_TYPES[field.kind]
)
_RAW_COLUMN_TYPES = _build_notice_columns(
    lambda field: field.raw_path, lambda _: StringType()
)
_JSON_COLUMN_TYPES = _build_notice_columns(
    lambda field: field.json_path, lambda _: StringType()
)

NOTICE_COLUMNS = tuple(_STORED_COLUMN_TYPES)
RAW_COLUMNS = tuple(_RAW_COLUMN_TYPES)

# Read every source leaf field as a string so that quoted numbers are not lost before they can be
# cast.
JSON_NOTICE = build_struct(**_JSON_COLUMN_TYPES)
RAW_NOTICE = build_struct(**_RAW_COLUMN_TYPES)

NOTICE_TABLE = build_struct(**_STORED_COLUMN_TYPES, segmento_mei=StringType())
STORED_NOTICES = build_struct(
    store_id=LongType(), **_STORED_COLUMN_TYPES, segmento_mei=StringType()
)
RAW_NOTICES = build_struct(
    record_id=LongType(),
    run_id=LongType(),
    received_at=TimestampNTZType(),
    **_RAW_COLUMN_TYPES,
)
API_PAGES = build_struct(
    page_id=LongType(),
    scan_id=LongType(),
    run_id=LongType(),
    data_inicial=StringType(),
    data_final=StringType(),
    modalidade=IntegerType(),
    attempt=IntegerType(),
    pagina=IntegerType(),
    fetched_at=TimestampNTZType(),
    http_status=IntegerType(),
    body=StringType(),
)
MODEL_REPLIES = build_struct(
    call_id=LongType(),
    numero_controle=StringType(),
    called_at=TimestampNTZType(),
    reply=StringType(),
    error_message=StringType(),
)
FLOW_RUNS = build_struct(
    run_id=LongType(),
    as_of=TimestampNTZType(),
    data_inicial=StringType(),
    data_final=StringType(),
    dias_alerta=IntegerType(),
    categorization_limit=IntegerType(),
)
SEGMENT_TAXONOMY = build_struct(segmento=StringType(), ordem=LongType())
