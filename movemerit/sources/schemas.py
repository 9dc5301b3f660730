"""Table schemas and column mappings for the source files that feed them."""

SCHEMAS = {
    "workbooks": """
        source_file string, sheet_kind string, delivered_at timestamp_ntz, file_bytes binary""",
    "hr_rows": """
        source_file string, source_row int, id_salarie string, nom string, prenom string,
        date_naissance string, date_embauche string, adresse string, type_contrat string,
        bu string, salaire_brut string, moyen_deplacement string, remarque string""",
    "sport_rows": """
        source_file string, source_row int, id_salarie string, pratique_sport string""",
    "employees": """
        employee_id string, last_name string, first_name string, birth_date date, hire_date date,
        address string, contract_type string, business_unit string, gross_salary decimal(10,2),
        transport_mode string, loaded_at timestamp_ntz""",
    "employee_sports": """
        employee_id string, declared_sport string, loaded_at timestamp_ntz""",
    "activities": """
        activity_id bigint, employee_id string, start_date timestamp_ntz, end_date timestamp_ntz,
        sport_type string, distance_m int, elapsed_seconds int, comment_text string,
        loaded_at timestamp_ntz""",
    "geocode_cache": """
        cache_key string, coords array<double>""",
    "gazetteer": """
        address string, lat double, lon double""",
    "rewards": """
        run_id string, employee_id string, nb_activities int, eligible_prime boolean,
        prime_amount decimal(10,2), eligible_wellness boolean, wellness_days int,
        reward_category string, geo_alert_prime boolean, row_hash string, job_version string,
        created_at timestamp_ntz""",
    "privacy_requests": """
        request_id bigint, employee_id string, request_kind string, requested_at timestamp_ntz,
        new_address string, new_transport_mode string, new_gross_salary decimal(10,2)""",
    "run_log": """
        run_id string, run_date timestamp_ntz, job_version string, status string, dq_score int,
        n_employees int, n_prime int, n_wellness int, total_cost_eur decimal(12,2),
        n_geo_alerts int, duration_seconds decimal(8,2), details_json string""",
    "sport_catalog": """
        sport_type string, emoji string, lead_in string, has_distance boolean, min_speed double,
        usual_speed double, max_speed double""",
    "road_junctions": """
        junction_id bigint, lat double, lon double""",
    "roads": """
        road_id bigint, from_junction bigint, to_junction bigint, length_m int, may_walk boolean,
        may_cycle boolean, one_way boolean""",
    "audited_activities": """
        activity_id bigint, employee_id string, start_date timestamp_ntz, end_date timestamp_ntz,
        sport_type string, distance_m int, elapsed_seconds int, loaded_at timestamp_ntz,
        finding string""",
}

# Lineage columns that locate a row in its source file. Together they define the source order.
POSITION = ("source_file", "source_row")

# One tuple per source field: (table column, text file column, workbook header).
HR_FIELDS = (
    ("employee_id", "id_salarie", "ID salarié"),
    ("last_name", "nom", "Nom"),
    ("first_name", "prenom", "Prénom"),
    ("birth_date", "date_naissance", "Date de naissance"),
    ("hire_date", "date_embauche", "Date d'embauche"),
    ("address", "adresse", "Adresse du domicile"),
    ("contract_type", "type_contrat", "Type de contrat"),
    ("business_unit", "bu", "BU"),
    ("gross_salary", "salaire_brut", "Salaire brut"),
    ("transport_mode", "moyen_deplacement", "Moyen de déplacement"),
)
SPORT_FIELDS = (
    ("employee_id", "id_salarie", "ID salarié"),
    ("declared_sport", "pratique_sport", "Pratique d'un sport"),
)

HR_COLUMNS = {source_col: target_col for target_col, source_col, _ in HR_FIELDS}
SPORT_COLUMNS = {source_col: target_col for target_col, source_col, _ in SPORT_FIELDS}
HR_HEADERS = {header: target_col for target_col, _, header in HR_FIELDS}
SPORT_HEADERS = {header: target_col for target_col, _, header in SPORT_FIELDS}

# Maximum length, in characters, of each stored string column.
MAX_LENGTHS = {
    "employee_id": 32,
    "last_name": 128,
    "first_name": 128,
    "contract_type": 16,
    "business_unit": 64,
    "transport_mode": 64,
    "declared_sport": 64,
    "sport_type": 64,
}
