"""Declared layouts of every table the engine reads or writes.

The column lists are the single source of truth: readers apply them to
Parquet scans, jobs project onto them before publishing, and the
contract check uses the declared widths.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
SHORT = T.ShortType()
BYTE = T.ByteType()
INT = T.IntegerType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
AMOUNT = T.DecimalType(15, 2)
WEIGHT = T.DecimalType(6, 3)

# The 47 business columns shared by silver and gold, in table order, with
# their declared type and maximum width in characters (None: not text).
BUSINESS_COLUMNS: list[tuple[str, T.DataType, int | None]] = [
    ("chassis_serial_number", STRING, 17),
    ("invoice_number", STRING, 9),
    ("issuance_date", DATE, None),
    ("material", STRING, 12),
    ("description", STRING, 50),
    ("descricao_do_produto", STRING, 255),
    ("descricao_da_cor", STRING, 50),
    ("manufacturing_year", SHORT, None),
    ("model_year", SHORT, None),
    ("total_amount", AMOUNT, None),
    ("sold_to_party_code", STRING, 20),
    ("sold_to_party_cnpj", STRING, 14),
    ("sold_to_party_name", STRING, 100),
    ("sold_to_party_state", STRING, 2),
    ("ship_to_party_code", STRING, 20),
    ("ship_to_party_cnpj", STRING, 14),
    ("ship_to_party_name", STRING, 100),
    ("ship_to_party_state", STRING, 2),
    ("payment_condition", STRING, 10),
    ("chave_de_acesso", STRING, 44),
    ("ncm", STRING, 10),
    ("cfop", STRING, 10),
    ("plant_code", STRING, 10),
    ("company_code", STRING, 12),
    ("division", STRING, 5),
    ("sap_document", STRING, 10),
    ("sales_order_number", STRING, 10),
    ("invoice_series", STRING, 8),
    ("no_do_motor", STRING, 20),
    ("codigo_da_cor", STRING, 10),
    ("potencia_motor", SHORT, None),
    ("cap_trac_max", WEIGHT, None),
    ("cilindradas_cc", SHORT, None),
    ("distancia_entre_eixo", SHORT, None),
    ("peso_liquido_ton", WEIGHT, None),
    ("peso_bruto_ton", WEIGHT, None),
    ("tipo_de_veiculo", STRING, 20),
    ("especie_do_veiculo", STRING, 20),
    ("tipo_do_combustivel", STRING, 2),
    ("tipo_de_pintura", STRING, 10),
    ("condicao_do_veiculo", STRING, 1),
    ("cap_ocup_max", BYTE, None),
    ("byd_cnpj_number", STRING, 14),
    ("vin_condition", STRING, 10),
    ("code_brand_mode", STRING, 10),
    ("sales_order_type", STRING, 6),
    ("item_category", STRING, 9),
]

BUSINESS_NAMES = [name for name, _, _ in BUSINESS_COLUMNS]

# Business columns that are trimmed but keep their value when blank.
REQUIRED_TEXT = ("chassis_serial_number", "invoice_number", "chave_de_acesso")
# Year columns arrive as text and are stored as small integers.
YEAR_COLUMNS = ("manufacturing_year", "model_year")
# Columns copied from the extract with their arriving type.
COPIED_COLUMNS = (
    "issuance_date", "total_amount", "potencia_motor", "cap_trac_max", "cilindradas_cc",
    "distancia_entre_eixo", "peso_liquido_ton", "peso_bruto_ton", "cap_ocup_max",
)
# The extract spells this column differently from silver and gold.
RAW_ITEM_CATEGORY = "item_categoy"

# The six columns enrichment owns; a gold load never overwrites them.
ENRICHMENT_COLUMNS = (
    "division_description", "store_name_crm", "dealer_group",
    "payment_condition_description_dim", "plant_description", "origem_chassi",
)
ENRICHMENT_WIDTHS = {
    "division_description": 100, "store_name_crm": 100, "dealer_group": 100,
    "payment_condition_description_dim": 255, "plant_description": 100, "origem_chassi": 20,
}


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _raw_fields() -> list[tuple[str, T.DataType]]:
    fields: list[tuple[str, T.DataType]] = [("id", LONG)]
    for name, dtype, _ in BUSINESS_COLUMNS:
        if name in YEAR_COLUMNS:
            dtype = STRING
        if name == "item_category":
            name = RAW_ITEM_CATEGORY
        fields.append((name, dtype))
    fields += [("dt_carga", TS), ("source_file", STRING)]
    return fields


RAW_SCHEMA = _struct(_raw_fields())

SILVER_SCHEMA = _struct(
    [("id", LONG), ("id_bronze", LONG)]
    + [(n, t) for n, t, _ in BUSINESS_COLUMNS]
    + [("dt_carga", TS), ("id_execucao", LONG), ("usuario", STRING), ("source_file", STRING)]
)


def _gold_fields(enriched: bool) -> list[tuple[str, T.DataType]]:
    fields: list[tuple[str, T.DataType]] = [("id", LONG), ("id_silver", LONG)]
    for name, dtype, _ in BUSINESS_COLUMNS:
        fields.append((name, dtype))
        if enriched and name == "division":
            fields.append(("division_description", STRING))
    fields += [
        ("dt_carga_silver", TS), ("dt_carga_gold", TS), ("id_execucao", LONG),
        ("usuario", STRING), ("source_file", STRING),
    ]
    if enriched:
        fields += [(c, STRING) for c in ENRICHMENT_COLUMNS if c != "division_description"]
    return fields


GOLD_BASE_SCHEMA = _struct(_gold_fields(enriched=False))
GOLD_SCHEMA = _struct(_gold_fields(enriched=True))

# Copies of gold kept after some runs.
SNAPSHOT_SCHEMA = _struct([("id_snapshot", LONG), ("snapshot_run", LONG), *_gold_fields(enriched=True)])

RUN_LOG_SCHEMA = _struct([
    ("id_execution", LONG), ("procedure_name", STRING), ("source_table", STRING),
    ("target_table", STRING), ("execution_status", STRING), ("started_at", TS),
    ("finished_at", TS), ("source_rows", LONG), ("selected_rows", LONG),
    ("inserted_rows", LONG), ("updated_rows", LONG), ("rejected_rows", LONG),
    ("executed_by", STRING), ("error_code", STRING), ("error_message", STRING),
    ("execution_duration_seconds", LONG), ("created_at", TS),
])

CFOP_SCHEMA = _struct([("cfop", STRING), ("ativo", INT), ("cfop_car", STRING)])
NCM_SCHEMA = _struct([("ncm", STRING), ("ativo", INT)])
DEALER_SCHEMA = _struct([
    ("sap_code", LONG), ("status_store", STRING), ("store_name_crm", STRING), ("dealer_group", STRING),
])
PAYMENT_SCHEMA = _struct([("cond_pgto_sap", STRING), ("payment_term_description_bp", STRING)])
PLANT_SCHEMA = _struct([("plant_code", STRING), ("plant_description", STRING)])
ORDER_TYPE_SCHEMA = _struct([("sales_order_type", STRING), ("sales_order_type_description", STRING)])

# Table name -> declared schema, for every table the engine knows.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "invoice_raw": RAW_SCHEMA,
    "invoice_silver": SILVER_SCHEMA,
    "vehicle_gold": GOLD_SCHEMA,
    "gold_snapshots": SNAPSHOT_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "cfop_codes": CFOP_SCHEMA,
    "ncm_codes": NCM_SCHEMA,
    "dealer_stores": DEALER_SCHEMA,
    "payment_terms": PAYMENT_SCHEMA,
    "plant_codes": PLANT_SCHEMA,
    "order_types": ORDER_TYPE_SCHEMA,
}

# Declared maximum widths of silver's text columns; the load fails when a
# winner exceeds one of them.
SILVER_WIDTHS: dict[str, int] = {n: w for n, _, w in BUSINESS_COLUMNS if w is not None}
SILVER_WIDTHS["source_file"] = 255
# Silver columns that must hold a value in every stored row.
SILVER_NOT_NULL = ("chassis_serial_number", "invoice_number", "issuance_date", "dt_carga")
# The same for gold: widths of its own text columns, and required values.
# A gold load writes all but the enrichment columns and its own stamps.
GOLD_LOAD_WIDTHS: dict[str, int] = {**SILVER_WIDTHS, "usuario": 100}
GOLD_LOAD_NOT_NULL = ("id_silver", "chassis_serial_number", "invoice_number", "issuance_date",
                      "chave_de_acesso", "usuario")
GOLD_WIDTHS: dict[str, int] = {**GOLD_LOAD_WIDTHS, **ENRICHMENT_WIDTHS}
GOLD_NOT_NULL = (*GOLD_LOAD_NOT_NULL, "dt_carga_gold", "id_execucao")

# Names the run log uses for the layers.
BRONZE_TABLE = "bronze_invoice"
SILVER_TABLE = "silver_invoice"
GOLD_TABLE = "gold_invoice"

# Procedure names recorded in the run log.
SILVER_PROCEDURE = "sp_load_silver"
GOLD_PROCEDURE = "sp_load_gold"
ENRICH_PROCEDURE = "sp_enrich_gold"
REFRESH_PROCEDURE = "sp_process_pipeline"
WITHDRAW_PROCEDURE = "sp_withdraw_extract_file"
RESTORE_PROCEDURE = "sp_restore_gold"

# Ship-to codes of the company's own internal destinations; invoices to
# them never reach gold.
INTERNAL_DESTINATIONS = ("CBYDBR08", "CBYDBR0K", "CBYDBR70")
