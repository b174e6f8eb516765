"""Prompt building and response parsing for business segment classification."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    get,
    lit,
    lower,
    when,
)

# Business segments for individual micro-entrepreneurs, ordered by match priority.
SEGMENTS = (
    "Alimentação e Bebidas",
    "Construção Civil e Reformas",
    "Tecnologia da Informação e Comunicação",
    "Limpeza e Conservação",
    "Manutenção e Reparos",
    "Transporte e Logística",
    "Educação e Treinamento",
    "Saúde e Bem-estar",
    "Comércio em Geral",
    "Artesanato e Manufatura",
    "Serviços Administrativos",
    "Outros",
)
FALLBACK_SEGMENT = "Outros"

SHORT_TEMPLATE = "Escolha um segmento:\n{segments}\nObjeto: {text}\nSegmento:"
GUIDED_TEMPLATE = (
    "Um órgão público quer comprar o que está descrito em 'Objeto'. Diga em qual ramo atua o "
    "pequeno fornecedor que atenderia a essa compra. Copie um único nome da lista e nada mais.\n"
    "{segments}\nObjeto: {text}\nSegmento:"
)


def split_prompt_template(template: str, segments: Sequence[str]) -> tuple[str, str]:
    """Return the prompt prefix and suffix that surround the notice text.

    The template must contain `{text}` once. `{segments}` expands to one '- name' line per segment.
    """
    if template.count("{text}") != 1:
        raise ValueError("a prompt template must hold {text} exactly once")
    segment_lines = "\n".join(f"- {segment}" for segment in segments)
    prefix, suffix = (
        part.replace("{segments}", segment_lines) for part in template.split("{text}")
    )
    return prefix, suffix


def build_prompt(text: Column, template: str, segments: Sequence[str]) -> Column:
    """Build the prompt for a notice, inserting its full text verbatim."""
    prefix, suffix = split_prompt_template(template, segments)
    return concat(lit(prefix), text, lit(suffix))


def extract_segments(response: Column, segments: Sequence[str]) -> Column:
    """Return the segments named in full in a response, ignoring case, in priority order."""
    response_lower = lower(response)
    return array_compact(
        array(
            *(
                when(response_lower.contains(segment.lower()), segment)
                for segment in segments
            )
        )
    )


def resolve_segment(response: Column, segments: Sequence[str]) -> Column:
    """Return the highest-priority segment in a response, or the fallback if none matches.

    A null response indicates a failed call and returns null.
    """
    first_match = get(extract_segments(response, segments), 0)
    return coalesce(first_match, when(response.isNotNull(), FALLBACK_SEGMENT))
