"""DuckDB SQL stating what many queries return, written independently of
the Spark code, over views named like the tables. The tests run each
statement and compare its rows with the Spark query's.

Run parameters are pinned as in the query forms: user ``vinlake``,
clock 2025-02-01 00:00:00, run id one more than the log's greatest.
"""

from __future__ import annotations

from vinlake import schemas

RUN_USER = "'vinlake'"
RUN_CLOCK = "TIMESTAMP '2025-02-01 00:00:00'"
AS_OF = "TIMESTAMP '2024-10-01 00:00:00'"
INTERNAL = ", ".join(f"'{c}'" for c in schemas.INTERNAL_DESTINATIONS)


def _t(c: str) -> str:
    return f"trim({c}, ' ')"


def _blank(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def _year(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}') THEN CAST(trim({c}, ' ') AS SMALLINT) END"


def _gold_year(c: str) -> str:
    return f"CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{4}}') THEN {c} END"


def _clean(name: str, src: str, year) -> str:
    if name in schemas.REQUIRED_TEXT:
        return _t(src)
    if name in schemas.YEAR_COLUMNS:
        return year(src)
    if name == "ncm":
        return f"nullif(replace(trim({src}, ' '), '.', ''), '')"
    if name in schemas.COPIED_COLUMNS:
        return src
    return _blank(src)


def _business(prefix: str, year, item_source: str) -> str:
    out = []
    for name, _, _ in schemas.BUSINESS_COLUMNS:
        src = item_source if name == "item_category" else name
        out.append(f"{_clean(name, prefix + src, year)} AS {name}")
    return ",\n    ".join(out)


RAW_COLS = ", ".join(schemas.RAW_SCHEMA.fieldNames())
SILVER_COLS = schemas.SILVER_SCHEMA.fieldNames()
GOLD_COLS = schemas.GOLD_SCHEMA.fieldNames()

# Validity of raw rows and the winning valid version per access key.
SILVER_CTES = f"""
cfop_keys AS (
  SELECT DISTINCT upper(cfop) AS k FROM cfop_codes
  WHERE ativo = 1 AND upper(cfop_car) = 'YES' AND cfop IS NOT NULL),
ncm_keys AS (
  SELECT DISTINCT upper(replace(trim(ncm, ' '), '.', '')) AS k FROM ncm_codes
  WHERE ativo = 1 AND replace(trim(ncm, ' '), '.', '') <> ''),
flagged AS (
  SELECT r.*,
    c.k IS NULL AS bad_cfop,
    n.k IS NULL AS bad_ncm,
    coalesce(trim(r.chassis_serial_number, ' '), '') = '' AS blank_chassis,
    coalesce(trim(r.invoice_number, ' '), '') = '' AS blank_invoice_number,
    r.issuance_date IS NULL AS null_issuance_date,
    NOT coalesce(regexp_full_match(trim(r.chave_de_acesso, ' '), '[0-9]{{44}}'), false) AS bad_access_key
  FROM invoice_raw r
  LEFT JOIN cfop_keys c ON c.k = upper(trim(r.cfop, ' '))
  LEFT JOIN ncm_keys n ON n.k = upper(replace(trim(r.ncm, ' '), '.', ''))),
gated AS (
  SELECT *, NOT (bad_cfop OR bad_ncm OR blank_chassis OR blank_invoice_number
                 OR null_issuance_date OR bad_access_key) AS is_valid
  FROM flagged),
ranked AS (
  SELECT *, trim(chave_de_acesso, ' ') AS access_key,
    row_number() OVER (PARTITION BY trim(chave_de_acesso, ' ')
                       ORDER BY dt_carga DESC NULLS LAST, id DESC) AS rn,
    count(DISTINCT id) OVER (PARTITION BY trim(chave_de_acesso, ' ')) AS valid_versions
  FROM gated WHERE is_valid),
winners AS (SELECT * FROM ranked WHERE rn = 1),
std AS (
  SELECT id AS id_bronze,
    {_business('', _year, 'item_categoy')},
    dt_carga,
    {_blank('source_file')} AS source_file
  FROM winners)
"""

SILVER_FLAG_COLS = "bad_cfop, bad_ncm, blank_chassis, blank_invoice_number, null_issuance_date, bad_access_key"

# Gold eligibility of silver rows.
def _gold_gate(table: str) -> str:
    return f"""
gate AS (
  SELECT s.*,
    (coalesce(length(trim(chassis_serial_number, ' ')), 0) <> 17) AS bad_chassis,
    issuance_date IS NULL AS null_issuance_date,
    NOT coalesce(regexp_full_match(trim(chave_de_acesso, ' '), '[0-9]{{44}}'), false) AS bad_access_key,
    (nullif(trim(ship_to_party_code, ' '), '') IS NULL
     OR upper(trim(ship_to_party_code, ' ')) IN ({INTERNAL})) AS excluded_destination
  FROM {table} s),
gflags AS (
  SELECT *, (bad_chassis OR null_issuance_date OR bad_access_key) AS rejected FROM gate),
eligible AS (
  SELECT *, upper(trim(chassis_serial_number, ' ')) AS chassis_key
  FROM gflags WHERE NOT rejected AND NOT excluded_destination),
vranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY chassis_key
                       ORDER BY issuance_date DESC NULLS LAST, invoice_number DESC NULLS LAST, id DESC) AS vrn,
    count(*) OVER (PARTITION BY chassis_key) AS candidates
  FROM eligible),
vwinners AS (SELECT * FROM vranked WHERE vrn = 1)
"""


RUN_ID = "(SELECT coalesce(max(id_execution), 0) + 1 FROM run_log)"

# The latest event per run.
RUN_STATE_CTES = """
events AS (SELECT DISTINCT * FROM run_log),
states AS (
  SELECT * EXCLUDE (srn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_execution
      ORDER BY (execution_status <> 'RUNNING') DESC, finished_at DESC NULLS LAST,
               created_at DESC NULLS LAST, procedure_name DESC NULLS LAST, source_table DESC NULLS LAST,
               target_table DESC NULLS LAST, execution_status DESC NULLS LAST, started_at DESC NULLS LAST,
               source_rows DESC NULLS LAST, selected_rows DESC NULLS LAST, inserted_rows DESC NULLS LAST,
               updated_rows DESC NULLS LAST, rejected_rows DESC NULLS LAST, executed_by DESC NULLS LAST,
               error_code DESC NULLS LAST, error_message DESC NULLS LAST,
               execution_duration_seconds DESC NULLS LAST) AS srn
    FROM events) WHERE srn = 1)
"""

# Lookups after their filters, one row per key.
LOOKUP_CTES = """
cands AS (
  SELECT 'dealer' AS lookup, upper(lpad(CAST(sap_code AS VARCHAR), 10, '0')) AS lookup_key,
         nullif(trim(store_name_crm, ' '), '') AS value_1, nullif(trim(dealer_group, ' '), '') AS value_2
  FROM dealer_stores WHERE upper(status_store) = 'OPENED STORE' AND sap_code IS NOT NULL
  UNION ALL
  SELECT 'payment', upper(trim(cond_pgto_sap, ' ')), trim(payment_term_description_bp, ' '), NULL
  FROM payment_terms
  WHERE coalesce(trim(cond_pgto_sap, ' '), '') NOT IN ('', '-')
    AND coalesce(trim(payment_term_description_bp, ' '), '') NOT IN ('', '-')
  UNION ALL
  SELECT 'plant', upper(trim(plant_code, ' ')), trim(plant_description, ' '), NULL
  FROM plant_codes
  WHERE coalesce(trim(plant_code, ' '), '') NOT IN ('', '-')
    AND coalesce(trim(plant_description, ' '), '') NOT IN ('', '-')
  UNION ALL
  SELECT 'division', upper(trim(sales_order_type, ' ')), trim(sales_order_type_description, ' '), NULL
  FROM order_types
  WHERE coalesce(trim(sales_order_type, ' '), '') <> ''
    AND coalesce(trim(sales_order_type_description, ' '), '') <> ''),
resolved AS (
  SELECT lookup, lookup_key, value_1, value_2 FROM (
    SELECT *, row_number() OVER (PARTITION BY lookup, lookup_key
                                 ORDER BY value_1 DESC NULLS LAST, value_2 DESC NULLS LAST) AS lrn
    FROM cands) WHERE lrn = 1)
"""


def _enrich_ctes(gold: str) -> str:
    """Gold in the enriched shape with each step's match."""
    return f"""
{LOOKUP_CTES},
eg AS (
  SELECT g.*,
    d.lookup_key IS NOT NULL AS dealer_matched, d.value_1 AS d_name, d.value_2 AS d_group,
    p.lookup_key IS NOT NULL AS payment_matched, p.value_1 AS p_desc,
    l.lookup_key IS NOT NULL AS plant_matched, l.value_1 AS l_desc,
    v.lookup_key IS NOT NULL AS division_matched, v.value_1 AS v_desc,
    CASE WHEN regexp_full_match(left(trim(g.chassis_serial_number, ' '), 1), '[A-Za-z]') THEN 'Importado'
         WHEN regexp_full_match(left(trim(g.chassis_serial_number, ' '), 1), '[0-9]') THEN 'Nacional'
    END AS new_origin
  FROM {gold} g
  LEFT JOIN resolved d ON d.lookup = 'dealer'
    AND d.lookup_key = upper(nullif(trim(g.ship_to_party_code, ' '), ''))
  LEFT JOIN resolved p ON p.lookup = 'payment'
    AND coalesce(trim(g.payment_condition, ' '), '') NOT IN ('', '-')
    AND p.lookup_key = upper(trim(g.payment_condition, ' '))
  LEFT JOIN resolved l ON l.lookup = 'plant'
    AND coalesce(trim(g.plant_code, ' '), '') NOT IN ('', '-')
    AND l.lookup_key = upper(trim(g.plant_code, ' '))
  LEFT JOIN resolved v ON v.lookup = 'division'
    AND v.lookup_key = upper(nullif(trim(g.division, ' '), ''))),
enriched AS (
  SELECT * REPLACE (
    CASE WHEN dealer_matched THEN d_name ELSE store_name_crm END AS store_name_crm,
    CASE WHEN dealer_matched THEN d_group ELSE dealer_group END AS dealer_group,
    CASE WHEN payment_matched THEN p_desc ELSE payment_condition_description_dim END
      AS payment_condition_description_dim,
    CASE WHEN plant_matched THEN l_desc ELSE plant_description END AS plant_description,
    new_origin AS origem_chassi,
    CASE WHEN division_matched THEN v_desc ELSE division_description END AS division_description)
  FROM eg)
"""


def _width_checks() -> str:
    parts = []
    for c, w in schemas.SILVER_WIDTHS.items():
        parts.append(f"SELECT chave_de_acesso AS access_key, '{c}' AS column_name, 'width' AS rule, "
                     f"CAST(length({c}) AS INTEGER) AS length FROM std WHERE length({c}) > {w}")
    for c in schemas.SILVER_NOT_NULL:
        parts.append(f"SELECT chave_de_acesso, '{c}', 'not_null', CAST(NULL AS INTEGER) FROM std "
                     f"WHERE {c} IS NULL")
    return "\nUNION ALL\n".join(parts)


def _silver_after_load(run_id: str = RUN_ID) -> str:
    """Silver after one load: winners upserted into prior silver."""
    cols = []
    for c in SILVER_COLS:
        if c == "id":
            cols.append("CASE WHEN p.id IS NOT NULL THEN p.id ELSE n.new_id END AS id")
        elif c == "id_execucao":
            cols.append(f"CASE WHEN w.chave_de_acesso IS NOT NULL THEN {run_id} ELSE p.id_execucao END AS id_execucao")
        elif c == "usuario":
            cols.append(f"CASE WHEN w.chave_de_acesso IS NOT NULL THEN {RUN_USER} ELSE p.usuario END AS usuario")
        else:
            cols.append(f"CASE WHEN w.chave_de_acesso IS NOT NULL THEN w.{c} ELSE p.{c} END AS {c}")
    sel = ",\n    ".join(cols)
    return f"""
prior AS (SELECT *, upper(trim(chave_de_acesso, ' ')) AS k FROM invoice_silver),
wk AS (SELECT *, upper(chave_de_acesso) AS k FROM std),
newk AS (
  SELECT wk.k, (SELECT coalesce(max(id), 0) FROM invoice_silver)
               + row_number() OVER (ORDER BY wk.k) AS new_id
  FROM wk WHERE wk.k NOT IN (SELECT k FROM prior WHERE k IS NOT NULL)),
new_silver AS (
  SELECT
    {sel}
  FROM wk w FULL OUTER JOIN prior p ON w.k = p.k
  LEFT JOIN newk n ON n.k = w.k)
"""


def _gold_after_load(silver: str, gold: str, run_id: str) -> str:
    """Gold after one load of ``silver`` into ``gold``."""
    write = ("(s.chassis_key IS NOT NULL AND (t.chassis_key IS NULL OR t.id_silver IS DISTINCT FROM s.id_silver"
             " OR t.dt_carga_silver IS DISTINCT FROM s.dt_carga_silver))")
    cols = []
    for c in GOLD_COLS:
        if c == "id":
            cols.append("CASE WHEN t.id IS NOT NULL THEN t.id ELSE n.new_id END AS id")
        elif c in schemas.ENRICHMENT_COLUMNS:
            cols.append(f"t.{c} AS {c}")
        elif c == "dt_carga_gold":
            cols.append(f"CASE WHEN {write} THEN {RUN_CLOCK} ELSE t.dt_carga_gold END AS dt_carga_gold")
        elif c == "id_execucao":
            cols.append(f"CASE WHEN {write} THEN {run_id} ELSE t.id_execucao END AS id_execucao")
        elif c == "usuario":
            cols.append(f"CASE WHEN {write} THEN {RUN_USER} ELSE t.usuario END AS usuario")
        else:
            cols.append(f"CASE WHEN {write} THEN s.{c} ELSE t.{c} END AS {c}")
    sel = ",\n    ".join(cols)
    return f"""
{_gold_gate(silver)},
gproj AS (
  SELECT chassis_key, id AS id_silver,
    {_business('', _gold_year, 'item_category')},
    dt_carga AS dt_carga_silver,
    {_blank('source_file')} AS source_file
  FROM vwinners),
gprior AS (SELECT *, upper(trim(chassis_serial_number, ' ')) AS chassis_key FROM {gold}),
gnew AS (
  SELECT chassis_key, (SELECT coalesce(max(id), 0) FROM {gold})
                      + row_number() OVER (ORDER BY chassis_key) AS new_id
  FROM gproj WHERE chassis_key NOT IN (SELECT chassis_key FROM gprior WHERE chassis_key IS NOT NULL)),
gcounts AS (
  SELECT count(s.chassis_key) AS selected_rows,
         count(*) FILTER (WHERE s.chassis_key IS NOT NULL AND t.chassis_key IS NULL) AS inserted_rows,
         count(*) FILTER (WHERE {write} AND t.chassis_key IS NOT NULL) AS updated_rows
  FROM gproj s FULL OUTER JOIN gprior t ON s.chassis_key = t.chassis_key),
new_gold AS (
  SELECT
    {sel}
  FROM gproj s FULL OUTER JOIN gprior t ON s.chassis_key = t.chassis_key
  LEFT JOIN gnew n ON n.chassis_key = s.chassis_key)
"""


ORACLE_SQL: dict[str, str] = {}

ORACLE_SQL["silver_quality_gate"] = f"""
WITH {SILVER_CTES}
SELECT id, is_valid FROM gated"""

ORACLE_SQL["silver_rejected_rows"] = f"""
WITH {SILVER_CTES}
SELECT {RAW_COLS}, {SILVER_FLAG_COLS} FROM gated WHERE NOT is_valid"""

ORACLE_SQL["rejection_reason_counts"] = f"""
WITH {SILVER_CTES}
SELECT 'bad_cfop' AS reason, count(*) FILTER (WHERE bad_cfop) AS rejected_rows FROM gated
UNION ALL SELECT 'bad_ncm', count(*) FILTER (WHERE bad_ncm) FROM gated
UNION ALL SELECT 'blank_chassis', count(*) FILTER (WHERE blank_chassis) FROM gated
UNION ALL SELECT 'blank_invoice_number', count(*) FILTER (WHERE blank_invoice_number) FROM gated
UNION ALL SELECT 'null_issuance_date', count(*) FILTER (WHERE null_issuance_date) FROM gated
UNION ALL SELECT 'bad_access_key', count(*) FILTER (WHERE bad_access_key) FROM gated
UNION ALL SELECT 'any', count(*) FILTER (WHERE NOT is_valid) FROM gated"""

ORACLE_SQL["latest_per_access_key"] = f"""
WITH {SILVER_CTES}
SELECT access_key, id, dt_carga, valid_versions FROM winners"""

ORACLE_SQL["superseded_versions"] = f"""
WITH {SILVER_CTES}
SELECT DISTINCT g.id, trim(g.chave_de_acesso, ' ') AS access_key, g.dt_carga, w.id AS winner_id
FROM gated g JOIN winners w ON trim(g.chave_de_acesso, ' ') = w.access_key
WHERE g.is_valid AND g.id <> w.id"""

ORACLE_SQL["standardize_silver_rows"] = f"""
WITH {SILVER_CTES}
SELECT * FROM std"""

ORACLE_SQL["silver_as_of"] = ORACLE_SQL["standardize_silver_rows"].replace(
    "FROM invoice_raw r", f"FROM (SELECT * FROM invoice_raw WHERE dt_carga <= {AS_OF}) r")

ORACLE_SQL["new_access_keys"] = f"""
WITH {SILVER_CTES}
SELECT access_key, id AS id_bronze FROM winners
WHERE upper(access_key) NOT IN (
  SELECT upper(trim(chave_de_acesso, ' ')) FROM invoice_silver WHERE chave_de_acesso IS NOT NULL)"""

ORACLE_SQL["existing_access_keys"] = f"""
WITH {SILVER_CTES}
SELECT w.access_key, s.id AS silver_id, w.id AS id_bronze, s.id_bronze AS prior_id_bronze,
       w.id = s.id_bronze AS same_version
FROM winners w JOIN invoice_silver s ON upper(w.access_key) = upper(trim(s.chave_de_acesso, ' '))"""

ORACLE_SQL["assign_silver_ids"] = f"""
WITH {SILVER_CTES},
new_keys AS (
  SELECT access_key FROM winners
  WHERE upper(access_key) NOT IN (
    SELECT upper(trim(chave_de_acesso, ' ')) FROM invoice_silver WHERE chave_de_acesso IS NOT NULL))
SELECT access_key, (SELECT coalesce(max(id), 0) FROM invoice_silver)
       + row_number() OVER (ORDER BY access_key) AS id
FROM new_keys"""

ORACLE_SQL["silver_contract_violations"] = f"""
WITH {SILVER_CTES}
{_width_checks()}"""

ORACLE_SQL["silver_count_reconciliation"] = f"""
WITH {SILVER_CTES}
SELECT count(*) AS source_rows, count(*) FILTER (WHERE NOT is_valid) AS rejected_rows,
       (SELECT count(*) FROM winners) AS selected_rows,
       count(*) FILTER (WHERE is_valid) - (SELECT count(*) FROM winners) AS superseded_rows
FROM gated"""

ORACLE_SQL["active_fiscal_codes"] = """
SELECT DISTINCT 'cfop' AS code_type, cfop AS code FROM cfop_codes
WHERE ativo = 1 AND upper(cfop_car) = 'YES' AND cfop IS NOT NULL
UNION
SELECT DISTINCT 'ncm', nullif(replace(trim(ncm, ' '), '.', ''), '') FROM ncm_codes
WHERE ativo = 1 AND nullif(replace(trim(ncm, ' '), '.', ''), '') IS NOT NULL"""

ORACLE_SQL["load_batch_quality"] = f"""
WITH {SILVER_CTES}
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE is_valid) AS valid_rows,
       count(*) FILTER (WHERE NOT is_valid) AS rejected_rows,
       count(DISTINCT trim(chave_de_acesso, ' ')) AS distinct_keys,
       min(dt_carga) AS first_load, max(dt_carga) AS last_load
FROM gated GROUP BY source_file"""

ORACLE_SQL["invalid_year_values"] = f"""
WITH {SILVER_CTES},
years AS (
  SELECT access_key, 'manufacturing_year' AS column_name, manufacturing_year AS raw_value,
         {_year('manufacturing_year')} AS silver_value FROM winners
  UNION ALL
  SELECT access_key, 'model_year', model_year, {_year('model_year')} FROM winners)
SELECT access_key, column_name, raw_value, silver_value, {_gold_year('silver_value')} AS gold_value
FROM years
WHERE raw_value IS NOT NULL AND (silver_value IS NULL OR {_gold_year('silver_value')} IS NULL)"""

ORACLE_SQL["approx_top_ship_to"] = """
SELECT ship_to_party_code, CAST(n AS DOUBLE) AS est_rows FROM (
  SELECT nullif(trim(ship_to_party_code, ' '), '') AS ship_to_party_code, count(*) AS n
  FROM invoice_raw WHERE nullif(trim(ship_to_party_code, ' '), '') IS NOT NULL
  GROUP BY 1 ORDER BY n DESC, ship_to_party_code LIMIT 20)"""

ORACLE_SQL["latest_invoice_per_vehicle_from_raw"] = f"""
WITH {SILVER_CTES},
{_gold_gate('std').replace('id DESC) AS vrn', 'chave_de_acesso DESC) AS vrn')}
SELECT chassis_key, chave_de_acesso, invoice_number, issuance_date, total_amount, id_bronze
FROM vwinners"""

ORACLE_SQL["gold_quality_gate"] = f"""
WITH {_gold_gate('invoice_silver')}
SELECT id, rejected, excluded_destination, NOT rejected AND NOT excluded_destination AS eligible
FROM gflags"""

ORACLE_SQL["gold_rejected_rows"] = f"""
WITH {_gold_gate('invoice_silver')}
SELECT {', '.join(SILVER_COLS)}, bad_chassis, null_issuance_date, bad_access_key
FROM gflags WHERE rejected"""

ORACLE_SQL["internal_destination_rows"] = f"""
WITH {_gold_gate('invoice_silver')}
SELECT id, chassis_serial_number, chave_de_acesso,
       nullif(trim(ship_to_party_code, ' '), '') AS ship_to_party_code,
       CASE WHEN nullif(trim(ship_to_party_code, ' '), '') IS NULL THEN 'missing' ELSE 'internal' END
         AS destination_kind
FROM gflags WHERE excluded_destination AND NOT rejected"""

ORACLE_SQL["latest_invoice_per_vehicle"] = f"""
WITH {_gold_gate('invoice_silver')}
SELECT chassis_key, id AS silver_id, chassis_serial_number, invoice_number, issuance_date,
       chave_de_acesso, candidates
FROM vwinners"""

GOLD_CHANGE_SET = f"""
WITH {_gold_gate('invoice_silver')},
cs AS (
  SELECT w.chassis_key, w.id AS silver_id, g.id AS gold_id,
    CASE WHEN g.id IS NULL THEN 'new'
         WHEN g.id_silver IS DISTINCT FROM w.id OR g.dt_carga_silver IS DISTINCT FROM w.dt_carga
           THEN 'changed'
         ELSE 'unchanged' END AS change
  FROM vwinners w LEFT JOIN vehicle_gold g ON upper(trim(g.chassis_serial_number, ' ')) = w.chassis_key)
"""

ORACLE_SQL["gold_change_set"] = GOLD_CHANGE_SET + "SELECT * FROM cs"

ORACLE_SQL["assign_gold_ids"] = GOLD_CHANGE_SET + """
SELECT chassis_key, (SELECT coalesce(max(id), 0) FROM vehicle_gold)
       + row_number() OVER (ORDER BY chassis_key) AS id
FROM cs WHERE change = 'new'"""

ORACLE_SQL["stale_gold_vehicles"] = f"""
WITH {_gold_gate('invoice_silver')}
SELECT g.id, g.chassis_serial_number, g.id_silver, s.id IS NOT NULL AS silver_row_exists,
       coalesce(NOT s.rejected AND NOT s.excluded_destination, false) AS silver_row_eligible
FROM vehicle_gold g LEFT JOIN gflags s ON s.id = g.id_silver
WHERE upper(trim(g.chassis_serial_number, ' ')) NOT IN (SELECT chassis_key FROM vwinners)
   OR g.chassis_serial_number IS NULL"""

ORACLE_SQL["gold_shared_access_keys"] = """
SELECT trim(chave_de_acesso, ' ') AS access_key, count(*) AS gold_rows,
       list_sort(list_distinct(list(chassis_serial_number))) AS chassis
FROM vehicle_gold GROUP BY 1 HAVING count(*) >= 2"""

ORACLE_SQL["chassis_case_collisions"] = """
SELECT upper(trim(chassis_serial_number, ' ')) AS chassis_key,
       list_sort(list_distinct(list(trim(chassis_serial_number, ' ')))) AS spellings,
       count(*) AS silver_rows
FROM invoice_silver WHERE nullif(trim(chassis_serial_number, ' '), '') IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT trim(chassis_serial_number, ' ')) >= 2"""

ORACLE_SQL["vehicle_invoice_history"] = f"""
WITH {_gold_gate('invoice_silver')}
SELECT chassis_key, id AS silver_id, invoice_number, issuance_date, ship_to_party_code, total_amount,
       CAST(vrn AS INTEGER) AS rank
FROM vranked"""

ORACLE_SQL["rebilled_vehicles"] = f"""
WITH {_gold_gate('invoice_silver')}
SELECT chassis_key, count(*) AS invoices, min(issuance_date) AS first_issuance,
       max(issuance_date) AS last_issuance, count(DISTINCT trim(ship_to_party_code, ' ')) AS ship_to_codes
FROM eligible GROUP BY chassis_key HAVING count(*) >= 2"""

ORACLE_SQL["gold_sales_by_dealer_month"] = """
SELECT dealer_group, CAST(date_trunc('month', issuance_date) AS DATE) AS month, count(*) AS vehicles,
       CAST(sum(total_amount) AS DECIMAL(25, 2)) AS total_amount, count(total_amount) AS priced_vehicles
FROM vehicle_gold GROUP BY 1, 2"""

ORACLE_SQL["gold_vehicles_by_origin_model_year"] = """
SELECT origem_chassi, model_year, count(*) AS vehicles, avg(CAST(total_amount AS DOUBLE)) AS avg_amount
FROM vehicle_gold GROUP BY 1, 2"""

ORACLE_SQL["layer_freshness"] = """
SELECT 'raw' AS layer, count(*) AS rows, max(dt_carga) AS latest_load,
       count(*) FILTER (WHERE dt_carga IS NOT NULL AND (
         (SELECT max(dt_carga) FROM invoice_silver) IS NULL
         OR dt_carga > (SELECT max(dt_carga) FROM invoice_silver))) AS pending_rows
FROM invoice_raw
UNION ALL
SELECT 'silver', count(*), max(dt_carga),
       count(*) FILTER (WHERE dt_carga > (SELECT max(dt_carga_silver) FROM vehicle_gold))
FROM invoice_silver
UNION ALL
SELECT 'gold', count(*), max(dt_carga_gold), CAST(NULL AS BIGINT) FROM vehicle_gold"""

ORACLE_SQL["gold_lineage_trace"] = """
SELECT g.id AS gold_id, g.id_silver AS silver_id, s.id_bronze AS bronze_id, s.id_execucao AS silver_run_id,
       g.id_execucao AS gold_run_id, r.source_file, s.id IS NOT NULL AS silver_found,
       r.id IS NOT NULL AS bronze_found
FROM vehicle_gold g
LEFT JOIN invoice_silver s ON s.id = g.id_silver
LEFT JOIN (SELECT id, max(source_file) AS source_file FROM invoice_raw GROUP BY id) r ON r.id = s.id_bronze"""

ORACLE_SQL["lineage_orphans"] = """
SELECT 'silver' AS layer, id, 'bronze' AS link, id_bronze AS missing_id FROM invoice_silver
WHERE id_bronze NOT IN (SELECT id FROM invoice_raw)
UNION ALL
SELECT 'silver', id, 'run', id_execucao FROM invoice_silver
WHERE id_execucao NOT IN (SELECT id_execution FROM run_log)
UNION ALL
SELECT 'gold', id, 'silver', id_silver FROM vehicle_gold
WHERE id_silver NOT IN (SELECT id FROM invoice_silver)
UNION ALL
SELECT 'gold', id, 'run', id_execucao FROM vehicle_gold
WHERE id_execucao NOT IN (SELECT id_execution FROM run_log)"""

ORACLE_SQL["resolved_lookups"] = f"WITH {LOOKUP_CTES} SELECT * FROM resolved"

ORACLE_SQL["duplicate_lookup_keys"] = f"""
WITH {LOOKUP_CTES}
SELECT lookup, lookup_key, count(*) AS candidate_rows,
       count(DISTINCT (value_1, value_2)) AS distinct_values
FROM cands GROUP BY 1, 2 HAVING count(*) >= 2"""

ENRICH_VEHICLE_GOLD = _enrich_ctes("vehicle_gold")

ORACLE_SQL["dealer_enrichment"] = f"""
WITH {ENRICH_VEHICLE_GOLD}
SELECT e.id, e.dealer_matched AS matched, e.store_name_crm, e.dealer_group,
       (e.store_name_crm IS DISTINCT FROM g.store_name_crm OR e.dealer_group IS DISTINCT FROM g.dealer_group)
         AS changed
FROM enriched e JOIN vehicle_gold g ON g.id = e.id"""

ORACLE_SQL["payment_enrichment"] = f"""
WITH {ENRICH_VEHICLE_GOLD}
SELECT e.id, e.payment_matched AS matched, e.payment_condition_description_dim,
       e.payment_condition_description_dim IS DISTINCT FROM g.payment_condition_description_dim AS changed
FROM enriched e JOIN vehicle_gold g ON g.id = e.id"""

ORACLE_SQL["plant_enrichment"] = f"""
WITH {ENRICH_VEHICLE_GOLD}
SELECT e.id, e.plant_matched AS matched, e.plant_description,
       e.plant_description IS DISTINCT FROM g.plant_description AS changed
FROM enriched e JOIN vehicle_gold g ON g.id = e.id"""

ORACLE_SQL["division_enrichment"] = f"""
WITH {ENRICH_VEHICLE_GOLD}
SELECT e.id, e.division_matched AS matched, e.division_description,
       e.division_description IS DISTINCT FROM g.division_description AS changed
FROM enriched e JOIN vehicle_gold g ON g.id = e.id"""

ORACLE_SQL["chassis_origin"] = f"""
WITH {ENRICH_VEHICLE_GOLD}
SELECT id, new_origin AS origem_chassi, new_origin IS DISTINCT FROM origem_chassi AS changed FROM eg"""

ORACLE_SQL["unmatched_dealer_codes"] = f"""
WITH {LOOKUP_CTES},
dk AS (SELECT lookup_key FROM resolved WHERE lookup = 'dealer'),
codes AS (
  SELECT nullif(trim(ship_to_party_code, ' '), '') AS code, count(*) AS gold_rows
  FROM vehicle_gold WHERE nullif(trim(ship_to_party_code, ' '), '') IS NOT NULL GROUP BY 1)
SELECT code AS ship_to_party_code, gold_rows,
       coalesce(regexp_full_match(code, '[0-9]{{1,9}}') AND lpad(code, 10, '0') IN (SELECT lookup_key FROM dk),
                false) AS unpadded_match
FROM codes WHERE upper(code) NOT IN (SELECT lookup_key FROM dk)"""

ORACLE_SQL["enrichment_coverage"] = f"""
WITH {ENRICH_VEHICLE_GOLD}
SELECT 'store_name_crm' AS column_name, count(store_name_crm) AS filled_rows,
       count(*) - count(store_name_crm) AS null_rows FROM enriched
UNION ALL SELECT 'dealer_group', count(dealer_group), count(*) - count(dealer_group) FROM enriched
UNION ALL SELECT 'payment_condition_description_dim', count(payment_condition_description_dim),
       count(*) - count(payment_condition_description_dim) FROM enriched
UNION ALL SELECT 'plant_description', count(plant_description), count(*) - count(plant_description) FROM enriched
UNION ALL SELECT 'origem_chassi', count(origem_chassi), count(*) - count(origem_chassi) FROM enriched
UNION ALL SELECT 'division_description', count(division_description),
       count(*) - count(division_description) FROM enriched"""

ORACLE_SQL["enrich_gold"] = f"""
WITH {ENRICH_VEHICLE_GOLD}
SELECT {', '.join(GOLD_COLS)} FROM enriched"""

ORACLE_SQL["enrich_summary"] = f"""
WITH {ENRICH_VEHICLE_GOLD},
c AS (
  SELECT count(*) AS source_rows,
    count(*) FILTER (WHERE e.store_name_crm IS DISTINCT FROM g.store_name_crm
                        OR e.dealer_group IS DISTINCT FROM g.dealer_group) AS dealer_updated_rows,
    count(*) FILTER (WHERE e.payment_condition_description_dim IS DISTINCT FROM
                           g.payment_condition_description_dim) AS payment_updated_rows,
    count(*) FILTER (WHERE e.plant_description IS DISTINCT FROM g.plant_description) AS plant_updated_rows,
    count(*) FILTER (WHERE e.origem_chassi IS DISTINCT FROM g.origem_chassi) AS origem_chassi_updated_rows,
    count(*) FILTER (WHERE e.division_description IS DISTINCT FROM g.division_description)
      AS division_updated_rows
  FROM enriched e JOIN vehicle_gold g ON g.id = e.id)
SELECT {RUN_ID} AS id_execution, 'SUCCESS' AS execution_status, {RUN_CLOCK} AS started_at,
       {RUN_CLOCK} AS finished_at, CAST(0 AS BIGINT) AS execution_duration_seconds, source_rows,
       dealer_updated_rows, payment_updated_rows, plant_updated_rows, origem_chassi_updated_rows,
       division_updated_rows,
       dealer_updated_rows + payment_updated_rows + plant_updated_rows + origem_chassi_updated_rows
         + division_updated_rows AS total_updated_rows
FROM c"""

ORACLE_SQL["run_history"] = f"WITH {RUN_STATE_CTES} SELECT * FROM states"

ORACLE_SQL["failed_runs"] = f"""
WITH {RUN_STATE_CTES}
SELECT id_execution, procedure_name, started_at, finished_at, execution_duration_seconds, error_code,
       error_message
FROM states WHERE execution_status = 'ERROR'"""

ORACLE_SQL["unfinished_runs"] = """
SELECT id_execution, arg_min(procedure_name, started_at) AS procedure_name, min(started_at) AS started_at
FROM run_log GROUP BY id_execution HAVING count(*) FILTER (WHERE execution_status <> 'RUNNING') = 0"""

ORACLE_SQL["run_duration_stats"] = f"""
WITH {RUN_STATE_CTES}
SELECT procedure_name, count(*) AS runs,
       count(*) FILTER (WHERE execution_status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE execution_status = 'ERROR') AS failed,
       count(*) FILTER (WHERE execution_status = 'RUNNING') AS unfinished,
       avg(CAST(execution_duration_seconds AS DOUBLE)) FILTER (WHERE execution_status <> 'RUNNING')
         AS avg_duration_seconds,
       max(execution_duration_seconds) FILTER (WHERE execution_status <> 'RUNNING') AS max_duration_seconds,
       CAST(sum(source_rows) FILTER (WHERE execution_status = 'SUCCESS') AS BIGINT) AS total_source_rows
FROM states GROUP BY procedure_name"""

ORACLE_SQL["run_counter_checks"] = f"""
WITH {RUN_STATE_CTES},
ok AS (SELECT * FROM states WHERE execution_status = 'SUCCESS')
SELECT id_execution, procedure_name, 'silver_sum' AS check_name FROM ok
WHERE source_table = 'bronze_invoice' AND target_table = 'silver_invoice'
  AND inserted_rows + updated_rows <> selected_rows
UNION ALL SELECT id_execution, procedure_name, 'silver_total' FROM ok
WHERE source_table = 'bronze_invoice' AND target_table = 'silver_invoice'
  AND selected_rows + rejected_rows > source_rows
UNION ALL SELECT id_execution, procedure_name, 'gold_sum' FROM ok
WHERE source_table = 'silver_invoice' AND target_table = 'gold_invoice'
  AND inserted_rows + updated_rows > selected_rows
UNION ALL SELECT id_execution, procedure_name, 'gold_total' FROM ok
WHERE source_table = 'silver_invoice' AND target_table = 'gold_invoice'
  AND selected_rows + rejected_rows > source_rows
UNION ALL SELECT id_execution, procedure_name, 'enrichment_shape' FROM ok
WHERE source_table = 'gold_invoice' AND target_table = 'gold_invoice'
  AND (selected_rows <> source_rows OR inserted_rows <> 0 OR rejected_rows <> 0)"""

ORACLE_SQL["refresh_run_groups"] = f"""
WITH {RUN_STATE_CTES},
refreshes AS (
  SELECT id_execution AS refresh_id, execution_status AS status,
         lead(id_execution) OVER (ORDER BY id_execution) AS next_id
  FROM states WHERE source_table = 'bronze_invoice' AND target_table = 'gold_invoice'),
members AS (
  SELECT r.refresh_id, s.* FROM refreshes r JOIN states s
    ON s.id_execution > r.refresh_id AND (r.next_id IS NULL OR s.id_execution < r.next_id))
SELECT r.refresh_id, r.status, count(m.id_execution) AS stages,
       arg_min(m.procedure_name, m.id_execution) FILTER (WHERE m.execution_status = 'ERROR') AS failed_stage,
       arg_max(m.procedure_name, m.id_execution) AS last_stage
FROM refreshes r LEFT JOIN members m ON m.refresh_id = r.refresh_id
GROUP BY r.refresh_id, r.status"""

ORACLE_SQL["duplicate_log_events"] = """
SELECT id_execution, execution_status, count(*) AS copies
FROM run_log GROUP BY ALL HAVING count(*) >= 2""".replace(
    "GROUP BY ALL", "GROUP BY " + ", ".join(f.name for f in schemas.RUN_LOG_SCHEMA.fields))

ORACLE_SQL["open_run_record"] = f"""
SELECT {RUN_ID} AS id_execution, 'sp_process_pipeline' AS procedure_name,
       'bronze_invoice' AS source_table, 'gold_invoice' AS target_table, 'RUNNING' AS execution_status,
       {RUN_CLOCK} AS started_at, CAST(NULL AS TIMESTAMP) AS finished_at, CAST(0 AS BIGINT) AS source_rows,
       CAST(0 AS BIGINT) AS selected_rows, CAST(0 AS BIGINT) AS inserted_rows,
       CAST(0 AS BIGINT) AS updated_rows, CAST(0 AS BIGINT) AS rejected_rows, {RUN_USER} AS executed_by,
       CAST(NULL AS VARCHAR) AS error_code, CAST(NULL AS VARCHAR) AS error_message,
       CAST(NULL AS BIGINT) AS execution_duration_seconds, {RUN_CLOCK} AS created_at"""

ORACLE_SQL["load_silver"] = f"""
WITH {SILVER_CTES},
{_silver_after_load()}
SELECT * FROM new_silver"""

ORACLE_SQL["silver_load_summary"] = f"""
WITH {SILVER_CTES}
SELECT {RUN_ID} AS execution_id, 'SUCCESS' AS execution_status, {RUN_CLOCK} AS started_at,
       {RUN_CLOCK} AS finished_at, CAST(0 AS BIGINT) AS execution_duration_seconds,
       (SELECT count(*) FROM gated) AS source_rows,
       (SELECT count(*) FROM winners) AS selected_rows,
       (SELECT count(*) FROM winners WHERE upper(access_key) NOT IN (
          SELECT upper(trim(chave_de_acesso, ' ')) FROM invoice_silver)) AS inserted_rows,
       (SELECT count(*) FROM winners WHERE upper(access_key) IN (
          SELECT upper(trim(chave_de_acesso, ' ')) FROM invoice_silver)) AS updated_rows,
       (SELECT count(*) FROM gated WHERE NOT is_valid) AS rejected_rows"""

ORACLE_SQL["load_gold"] = f"""
WITH {_gold_after_load('invoice_silver', 'vehicle_gold', RUN_ID)}
SELECT * FROM new_gold"""

ORACLE_SQL["gold_load_summary"] = f"""
WITH {_gold_after_load('invoice_silver', 'vehicle_gold', RUN_ID)}
SELECT {RUN_ID} AS execution_id, 'SUCCESS' AS execution_status, {RUN_CLOCK} AS started_at,
       {RUN_CLOCK} AS finished_at, CAST(0 AS BIGINT) AS execution_duration_seconds,
       (SELECT count(*) FROM gflags) AS source_rows, selected_rows, inserted_rows, updated_rows,
       (SELECT count(*) FROM gflags WHERE rejected) AS rejected_rows
FROM gcounts"""


def _changed_columns(before: str, after: str, columns: list[str]) -> str:
    items = ", ".join(f"CASE WHEN {before}.{c} IS DISTINCT FROM {after}.{c} THEN '{c}' END"
                      for c in sorted(columns))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


ORACLE_SQL["refresh_all_layers"] = f"""
WITH {SILVER_CTES},
{_silver_after_load(RUN_ID + ' + 1')},
{_gold_after_load('new_silver', 'vehicle_gold', RUN_ID + ' + 2')},
{_enrich_ctes('new_gold')}
SELECT {', '.join(GOLD_COLS)} FROM enriched"""

_SILVER_FEED_COLS = [c for c in SILVER_COLS if c not in ("id", "id_execucao", "usuario")]
ORACLE_SQL["silver_change_feed"] = f"""
WITH {SILVER_CTES},
{_silver_after_load()},
feed AS (
  SELECT coalesce(a.chave_de_acesso, b.chave_de_acesso) AS chave_de_acesso,
         b.chave_de_acesso IS NULL AS inserted,
         a.id_execucao = {RUN_ID} AS written,
         {_changed_columns('b', 'a', _SILVER_FEED_COLS)} AS cols
  FROM new_silver a FULL OUTER JOIN invoice_silver b ON a.chave_de_acesso = b.chave_de_acesso)
SELECT chave_de_acesso,
       CASE WHEN inserted THEN 'insert' WHEN NOT written THEN 'untouched'
            WHEN len(cols) > 0 THEN 'update' ELSE 'restamp' END AS change,
       CASE WHEN NOT inserted AND written AND len(cols) > 0 THEN cols ELSE CAST([] AS VARCHAR[]) END
         AS changed_columns
FROM feed"""

_GOLD_FEED_COLS = [c for c in GOLD_COLS if c not in ("id", "dt_carga_gold", "id_execucao", "usuario")]
ORACLE_SQL["gold_change_feed"] = f"""
WITH {_gold_after_load('invoice_silver', 'vehicle_gold', RUN_ID)},
feed AS (
  SELECT coalesce(a.id, b.id) AS id, b.id IS NULL AS inserted, a.id_execucao = {RUN_ID} AS written,
         {_changed_columns('b', 'a', _GOLD_FEED_COLS)} AS cols
  FROM new_gold a FULL OUTER JOIN vehicle_gold b ON a.id = b.id)
SELECT id,
       CASE WHEN inserted THEN 'insert' WHEN written THEN 'update' ELSE 'untouched' END AS change,
       CASE WHEN NOT inserted AND written THEN cols ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM feed"""

ORACLE_SQL["access_key_chassis_changes"] = f"""
WITH {SILVER_CTES}
SELECT trim(chave_de_acesso, ' ') AS access_key,
       CAST(count(DISTINCT upper(trim(chassis_serial_number, ' '))) AS BIGINT) AS chassis_keys,
       list_sort(list_distinct(list(upper(trim(chassis_serial_number, ' '))))) AS chassis,
       count(DISTINCT id) AS versions, min(dt_carga) AS first_load, max(dt_carga) AS last_load
FROM gated WHERE is_valid
GROUP BY 1 HAVING count(DISTINCT upper(trim(chassis_serial_number, ' '))) >= 2"""

# A refresh stopped at its gold stage used ids n (refresh), n + 1 (silver)
# and n + 2 (gold); the rerun takes n + 3 onwards, so its gold stage is
# n + 5. Silver ids and values are those of one uninterrupted refresh.
ORACLE_SQL["resume_after_failed_stage"] = f"""
WITH {SILVER_CTES},
{_silver_after_load(RUN_ID + ' + 4')},
{_gold_after_load('new_silver', 'vehicle_gold', RUN_ID + ' + 5')},
{_enrich_ctes('new_gold')}
SELECT {', '.join(GOLD_COLS)} FROM enriched"""

ORACLE_SQL["approx_vehicles_per_dealer"] = f"""
WITH {SILVER_CTES}
SELECT nullif(trim(ship_to_party_code, ' '), '') AS ship_to_party_code,
       CAST(count(DISTINCT upper(trim(chassis_serial_number, ' '))) AS DOUBLE) AS est_vehicles
FROM gated WHERE is_valid GROUP BY 1"""

ORACLE_SQL["invoice_outcomes"] = f"""
WITH {SILVER_CTES}, {_silver_after_load()}, {_gold_gate('new_silver')},
ids AS (
  SELECT id, count(*) AS copies, max(nullif(trim(chave_de_acesso, ' '), '')) AS access_key, bool_or(is_valid) AS is_valid
  FROM gated GROUP BY id),
traced AS (
  SELECT i.*, w.id AS winner, g.rejected, g.excluded_destination, v.id <> g.id AS outranked, v.id_bronze AS shown
  FROM ids i LEFT JOIN winners w ON i.is_valid AND w.access_key = i.access_key
  LEFT JOIN gflags g ON w.id IS NOT NULL AND trim(g.chave_de_acesso, ' ') = i.access_key
  LEFT JOIN vwinners v ON v.chassis_key = upper(trim(g.chassis_serial_number, ' ')))
SELECT id, copies, access_key,
  CASE WHEN NOT is_valid THEN 'rejected' WHEN winner <> id THEN 'superseded' WHEN rejected THEN 'gold_rejected'
       WHEN excluded_destination THEN 'internal' WHEN outranked THEN 'outranked' ELSE 'shown' END AS outcome,
  CASE WHEN NOT is_valid THEN NULL WHEN winner <> id THEN winner
       WHEN NOT rejected AND NOT excluded_destination AND outranked THEN shown END AS replaced_by
FROM traced"""

# Clearing id_silver of the touched vehicles makes the gold load write them.
ORACLE_SQL["withdraw_extract_file"] = f"""
WITH bad AS (
  SELECT source_file AS f FROM invoice_silver WHERE source_file IS NOT NULL
  GROUP BY source_file ORDER BY count(*) DESC, source_file LIMIT 1),
invoice_raw AS (
  SELECT * FROM main.invoice_raw WHERE trim(source_file, ' ') IS DISTINCT FROM (SELECT f FROM bad)),
{SILVER_CTES}, {_silver_after_load()},
bad_silver AS (SELECT * FROM invoice_silver WHERE source_file = (SELECT f FROM bad)),
restored AS (
  SELECT * FROM new_silver WHERE id IN (SELECT id FROM bad_silver) AND upper(trim(chave_de_acesso, ' ')) IN (SELECT k FROM wk)),
touched AS (
  SELECT upper(trim(chassis_serial_number, ' ')) AS k FROM bad_silver
  UNION SELECT upper(trim(chassis_serial_number, ' ')) FROM restored
  UNION SELECT upper(trim(chassis_serial_number, ' ')) FROM vehicle_gold WHERE source_file = (SELECT f FROM bad)),
corrected AS (
  SELECT * FROM (SELECT * FROM restored UNION ALL
                 SELECT * FROM invoice_silver WHERE source_file IS DISTINCT FROM (SELECT f FROM bad))
  WHERE upper(trim(chassis_serial_number, ' ')) IN (SELECT k FROM touched)),
old_gold AS (
  SELECT * REPLACE (CASE WHEN upper(trim(chassis_serial_number, ' ')) IN (SELECT k FROM touched)
                         THEN NULL ELSE id_silver END AS id_silver) FROM vehicle_gold),
{_gold_after_load('corrected', 'old_gold', RUN_ID)}
SELECT * FROM new_gold WHERE id_silver IS NOT NULL"""


ORACLE_SQL["vehicles_missing_from_gold"] = f"""
WITH {SILVER_CTES}, {_silver_after_load()}, {_gold_gate('new_silver')},
shown AS (
  SELECT chassis_key AS k FROM vwinners UNION SELECT upper(trim(chassis_serial_number, ' ')) FROM vehicle_gold),
problems AS (
  SELECT g.id, g.dt_carga, upper(trim(g.chassis_serial_number, ' ')) AS chassis_key, list_filter([
    CASE WHEN bad_access_key THEN 'bad_access_key' END, CASE WHEN bad_cfop THEN 'bad_cfop' END,
    CASE WHEN bad_ncm THEN 'bad_ncm' END, CASE WHEN blank_invoice_number THEN 'blank_invoice_number' END,
    CASE WHEN length(trim(g.chassis_serial_number, ' ')) <> 17 THEN 'chassis_length' END,
    CASE WHEN coalesce(upper(trim(ship_to_party_code, ' ')), '') IN ('', {INTERNAL}) THEN 'destination' END,
    CASE WHEN null_issuance_date THEN 'null_issuance_date' END,
    CASE WHEN is_valid AND w.id <> g.id THEN 'superseded' END], lambda x: x IS NOT NULL) AS problems
  FROM gated g LEFT JOIN (SELECT id, access_key FROM winners) w ON w.access_key = trim(g.chave_de_acesso, ' ')
  WHERE trim(g.chassis_serial_number, ' ') <> ''),
ordered AS (
  SELECT *, count(*) OVER (PARTITION BY chassis_key) AS raw_rows, row_number() OVER (
    PARTITION BY chassis_key ORDER BY len(problems), dt_carga DESC NULLS LAST, id DESC) AS place
  FROM problems WHERE chassis_key NOT IN (SELECT k FROM shown WHERE k IS NOT NULL))
SELECT chassis_key, id AS raw_id, problems, raw_rows FROM ordered WHERE place = 1"""
