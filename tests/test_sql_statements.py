"""Every job with an SQL statement of its result matches it on the clean and the
dirty test tables."""

from __future__ import annotations

import pytest

from terrastat.plans import (age, age_sql, panel, panel_sql, population, population_sql, schools,
                             schools_sql, spatial, spatial_sql, territory, territory_sql)

from tests.conftest import assert_same, data_dir

CASES = [
    (territory.territory_register_load, territory_sql.TERRITORY_REGISTER_LOAD_SQL),
    (territory.register_hierarchy_check, territory_sql.REGISTER_HIERARCHY_CHECK_SQL),
    (population.census_series_build, population_sql.CENSUS_SERIES_FOCUS_SQL),
    (population.census_series_all, population_sql.CENSUS_SERIES_ALL_SQL),
    (population.table_store_roundtrip, population_sql.CENSUS_SERIES_ALL_SQL),
    (population.territorial_rollup, population_sql.TERRITORIAL_ROLLUP_SQL),
    (population.territorial_panel_all, population_sql.TERRITORIAL_PANEL_ALL_SQL),
    (population.intercensal_growth_all_units, population_sql.INTERCENSAL_GROWTH_ALL_UNITS_SQL),
    (population.urbanization_all_units, population_sql.URBANIZATION_ALL_UNITS_SQL),
    (population.absolute_change_all_units, population_sql.ABSOLUTE_CHANGE_ALL_UNITS_SQL),
    (population.reconcile_parent_totals, population_sql.RECONCILE_PARENT_TOTALS_SQL),
    (population.population_extract_validation, population_sql.POPULATION_EXTRACT_VALIDATION_SQL),
    (population.growth_ranking_by_state, population_sql.GROWTH_RANKING_BY_STATE_SQL),
    (population.municipal_share_of_region_all, population_sql.MUNICIPAL_SHARE_OF_REGION_ALL_SQL),
    (panel.population_panel_build, panel_sql.POPULATION_PANEL_SQL),
    (panel.intercensal_growth_build, panel_sql.INTERCENSAL_GROWTH_BUILD_SQL),
    (panel.growth_comparison, panel_sql.GROWTH_COMPARISON_SQL),
    (panel.transpose_growth, panel_sql.TRANSPOSE_GROWTH_SQL),
    (panel.urbanization_rate, panel_sql.URBANIZATION_RATE_SQL),
    (panel.share_of_parent, panel_sql.SHARE_OF_PARENT_SQL),
    (panel.unit_set_share, panel_sql.UNIT_SET_SHARE_SQL),
    (panel.population_by_residence, panel_sql.POPULATION_BY_RESIDENCE_SQL),
    (panel.census_report_figures, panel_sql.CENSUS_REPORT_FIGURES_SQL),
    (panel.formatted_population_table, panel_sql.FORMATTED_POPULATION_TABLE_SQL),
    (panel.formatted_growth_table, panel_sql.FORMATTED_GROWTH_TABLE_SQL),
    (panel.formatted_share_table, panel_sql.FORMATTED_SHARE_TABLE_SQL),
    (panel.formatted_urbanization_table, panel_sql.FORMATTED_URBANIZATION_TABLE_SQL),
    (age.age_export_ingest, age_sql.AGE_EXPORT_RECORDS_SQL),
    (age.harmonize_age_labels, age_sql.HARMONIZE_AGE_LABELS_SQL),
    (age.redistribute_unknown_age, age_sql.REDISTRIBUTE_UNKNOWN_AGE_SQL),
    (age.age_sex_structure_build, age_sql.AGE_SEX_STRUCTURE_SQL),
    (age.age_pyramid, age_sql.AGE_PYRAMID_SQL),
    (age.age_structure_all_municipalities, age_sql.AGE_STRUCTURE_ALL_MUNICIPALITIES_SQL),
    (age.age_pyramid_all_states, age_sql.AGE_PYRAMID_ALL_STATES_SQL),
    (age.age_table_by_sex, age_sql.AGE_TABLE_BY_SEX_SQL),
    (age.age_total_consistency, age_sql.AGE_TOTAL_CONSISTENCY_SQL),
    (schools.school_census_upsert, schools_sql.SCHOOL_CENSUS_UPSERT_SQL),
    (schools.school_register_all_years, schools_sql.SCHOOL_REGISTER_ALL_YEARS_SQL),
    (schools.school_register_build, schools_sql.SCHOOL_REGISTER_BUILD_SQL),
    (schools.school_dictionary_extend, schools_sql.SCHOOL_DICTIONARY_EXTEND_SQL),
    (schools.school_geocode, schools_sql.SCHOOL_GEOCODE_SQL),
    (schools.geocode_match_rate, schools_sql.GEOCODE_MATCH_RATE_SQL),
    (schools.school_address_ids, schools_sql.SCHOOL_ADDRESS_IDS_SQL),
    (schools.school_indicators_by_municipality, schools_sql.SCHOOL_INDICATORS_BY_MUNICIPALITY_SQL),
    (schools.schools_unknown_municipality, schools_sql.SCHOOLS_UNKNOWN_MUNICIPALITY_SQL),
    (spatial.density_classes, spatial_sql.DENSITY_CLASSES_SQL),
    (spatial.density_class_counts, spatial_sql.DENSITY_CLASS_COUNTS_SQL),
    (spatial.select_features, spatial_sql.SELECT_FEATURES_SQL),
    (spatial.layer_extent, spatial_sql.LAYER_EXTENT_SQL),
    (spatial.features_in_extent, spatial_sql.FEATURES_IN_EXTENT_SQL),
    (spatial.density_map_layers, spatial_sql.DENSITY_MAP_LAYERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql_statement(spark, job, sql, folder):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))
