"""Corporate-ride reporting: staged extract, route counts, spend views and access rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import concat_text, upper_text
from ..operators.ranking import top_k_per_group
from .claims import money_sum

# Weekday order, Sunday first, by the export's lower-case Portuguese names.
WEEKDAY_ORDER = (
    ("domingo", 1),
    ("segunda-feira", 2),
    ("terça-feira", 3),
    ("quarta-feira", 4),
    ("quinta-feira", 5),
    ("sexta-feira", 6),
    ("sábado", 7),
)
# Day-period order.
PERIOD_ORDER = (("MANHA", 1), ("TARDE", 2), ("NOITE", 3))

STAGED_COLUMNS = (
    "id_viagem", "data_solicitacao_local", "hora_solicitacao_local", "semana", "seq_semana",
    "periodo", "seq_periodo", "agrupamento", "programa", "grupo", "cidade", "bairropartida",
    "bairrodestino", "km", "duracao_min", "valor_transacao_brl_com_tributos", "comp",
)


def order_lookup(spark: SparkSession, pairs: Sequence[tuple[str, int]], key: str, value: str) -> DataFrame:
    """A literal order table (a handful of rows)."""
    return spark.createDataFrame(list(pairs), f"{key} string, {value} int")


def staged_trips(trip: DataFrame) -> DataFrame:
    """The report subset of the ride export, with group and calendar order numbers.

    The order tables are literal and tiny, so they are broadcast; a value not in
    them gets order 0.
    """
    spark = trip.sparkSession
    week = F.broadcast(order_lookup(spark, WEEKDAY_ORDER, "_semana", "seq_semana"))
    period = F.broadcast(order_lookup(spark, PERIOD_ORDER, "_periodo", "seq_periodo"))
    t = trip.join(week, F.col("semana") == F.col("_semana"), "left").join(
        period, F.col("periodo") == F.col("_periodo"), "left"
    )
    t = t.withColumn("seq_semana", F.coalesce("seq_semana", F.lit(0))).withColumn(
        "seq_periodo", F.coalesce("seq_periodo", F.lit(0))
    ).withColumn("agrupamento", upper_text("grup"))
    return t.select(*STAGED_COLUMNS)


def with_group(trip: DataFrame) -> DataFrame:
    return trip.withColumn("agrupamento", upper_text("grup"))


def route_counts(trip: DataFrame) -> DataFrame:
    """Trips per group and directed route; every row counts."""
    return (
        with_group(trip)
        .groupBy("agrupamento", "bairropartida", "bairrodestino")
        .agg(F.count(F.lit(1)).alias("viagens"))
        .withColumn("rota", concat_text("bairropartida", F.lit(" - "), "bairrodestino"))
        .select("agrupamento", "bairropartida", "bairrodestino", "rota", "viagens")
    )


def repeated_request_times(trip: DataFrame) -> DataFrame:
    """Local request times shared by more than one distinct trip, across all dates.

    Distinct (time, trip) pairs are formed first, a partial aggregate, so the count
    per time is a plain count of a small shuffle.
    """
    pairs = trip.where(F.col("hora_solicitacao_local").isNotNull() & F.col("id_viagem").isNotNull()).select(
        "hora_solicitacao_local", "id_viagem"
    ).distinct()
    return (
        pairs.groupBy("hora_solicitacao_local")
        .agg(F.count(F.lit(1)).alias("qtd_viagens"))
        .where(F.col("qtd_viagens") > 1)
    )


def trip_time_of_day_profile(trip: DataFrame) -> DataFrame:
    staged = staged_trips(trip).distinct()
    return staged.groupBy("seq_semana", "semana", "seq_periodo", "periodo").agg(
        F.count_distinct("id_viagem").alias("viagens"),
        money_sum("valor_transacao_brl_com_tributos").alias("valor"),
    )


def trip_spend_by_group_month(trip: DataFrame) -> DataFrame:
    t = with_group(trip.distinct())
    return t.groupBy("comp", "agrupamento").agg(
        F.count_distinct("id_viagem").alias("viagens"),
        money_sum("valor_transacao_brl_com_tributos").alias("valor"),
        F.sum(F.col("km").cast("double")).alias("km_total"),
        F.count_distinct("id_funcionario").alias("funcionarios"),
    )


def trip_duplicate_ids(trip: DataFrame) -> DataFrame:
    """Trip ids on more than one row: rows, distinct versions and summed value.

    Versions are the distinct whole rows of an id; both aggregates are partial.
    """
    per_version = trip.groupBy(*trip.columns).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("valor_transacao_brl_com_tributos").alias("_v"),
    )
    return (
        per_version.groupBy("id_viagem")
        .agg(
            F.sum("_n").alias("linhas"),
            F.count(F.lit(1)).alias("versoes"),
            F.sum("_v").cast("decimal(28,6)").alias("valor_total"),
        )
        .where(F.col("linhas") > 1)
    )


def top_riders_by_spend(trip: DataFrame, k: int = 5) -> DataFrame:
    t = trip.distinct().where(F.col("id_funcionario").isNotNull())
    per = t.groupBy("comp", "id_funcionario").agg(
        money_sum("valor_transacao_brl_com_tributos").alias("valor"),
        F.count_distinct("id_viagem").alias("viagens"),
    )
    ranked = top_k_per_group(per, ["comp"], [F.desc("valor"), F.asc("id_funcionario")], k, "posicao")
    return ranked.select("comp", "posicao", "id_funcionario", "valor", "viagens")


OVERLAP_HOURS = 1


def trip_overlap_audit(trip: DataFrame) -> DataFrame:
    """Pairs of rides of one employee that took place at the same time.

    Rides meet by employee and hour: the one that starts later in the hour of its start,
    the other in every hour that it lasts. So each pair is found once, and an employee
    who rides all the time is spread over the hours instead of pairing all their rides.
    """
    def moment(day: str, time: str):
        return F.try_to_timestamp(F.concat_ws(" ", F.col(day).cast("string"), F.col(time)), F.lit("yyyy-MM-dd HH:mm:ss"))

    def hour(t: str):
        return F.floor(F.unix_timestamp(t) / (3600 * OVERLAP_HOURS))

    rides = trip.where(F.col("tipo_transacao") == "VIAGEM").select(
        "id_funcionario", "id_viagem", moment("data_solicitacao_local", "hora_solicitacao_local").alias("start"),
        moment("data_chegada_local", "hora_chegada_local").alias("end")).where("start < end").distinct()
    first = rides.select(
        "id_funcionario", F.col("id_viagem").alias("viagem_1"), F.col("start").alias("inicio_1"), F.col("end").alias("_end_1"),
        F.explode(F.sequence(hour("start"), hour("end"))).alias("_hour"))
    second = rides.select(
        "id_funcionario", F.col("id_viagem").alias("viagem_2"), F.col("start").alias("inicio_2"), F.col("end").alias("_end_2"),
        hour("start").alias("_hour"))
    starts_first = (F.col("inicio_1") < F.col("inicio_2")) | (
        (F.col("inicio_1") == F.col("inicio_2")) & (F.col("viagem_1") < F.col("viagem_2")))
    pairs = first.join(second, ["id_funcionario", "_hour"]).where(
        starts_first & (F.col("viagem_1") != F.col("viagem_2")) & (F.col("inicio_2") < F.col("_end_1")))
    both = F.unix_timestamp(F.least("_end_1", "_end_2")) - F.unix_timestamp("inicio_2")
    return pairs.select("id_funcionario", "viagem_1", "inicio_1", "viagem_2", "inicio_2", both.cast("bigint").alias("segundos"))


# --- access ---------------------------------------------------------------------------------

ADMIN_ROLE = "ADMIN"


def access_list(
    licences: DataFrame, application: str, extra_rows: DataFrame,
    user_col: str = "usuario", app_col: str = "aplicacao",
) -> DataFrame:
    """Users of one application, upper-cased with role ADMIN, plus literal rows.

    ``extra_rows`` has the output columns (ACCESS, USERID, GRUPO) already.
    """
    users = licences.where(F.col(app_col) == application).select(
        F.lit(ADMIN_ROLE).alias("ACCESS"),
        upper_text(user_col).alias("USERID"),
        F.lit("*").alias("GRUPO"),
    )
    return users.unionByName(extra_rows.select("ACCESS", "USERID", "GRUPO"))


WILDCARD = "*"
NO_GRANT = "0"


def entitlement_filter(rows: DataFrame, grants: DataFrame, user: str, scope_col: str = "grupo",
                       user_col: str = "USERID", grant_col: str = "GRUPO") -> DataFrame:
    """Rows the signed-in ``user`` may see.

    The user's grants (upper-cased match) decide: '*' gives every row, a scope
    value gives rows whose ``scope_col`` equals it, '0' or no grant gives none.
    Scopes are joined by equality, once each, and the wildcard is a single flag, so no
    row is compared with every grant and the planner is free to choose the join.
    """
    mine = grants.where(F.upper(F.col(user_col)) == user.upper()).select(F.col(grant_col).alias("_scope"))
    everything = mine.agg(F.coalesce(F.bool_or(F.col("_scope") == WILDCARD), F.lit(False))).scalar()
    scopes = mine.where(~F.col("_scope").isin(WILDCARD, NO_GRANT)).distinct()
    seen = rows.join(scopes, F.col(scope_col) == F.col("_scope"), "left")
    return seen.where(everything | F.col("_scope").isNotNull()).drop("_scope")
