"""Registry of all jobs, keyed by name."""

from catalogspark.plans import (
    answers,
    catalogue,
    chemistry,
    deduplication,
    enrichment,
    exports,
    harmonization,
    inventory,
    prediction,
    pricing,
    quality,
    search,
    similarity,
    star,
    suppliers,
    taxonomy,
)
from catalogspark.streaming import feeds, monitors

JOBS = {
    job.__name__: job
    for job in (
        catalogue.source_consolidate,
        catalogue.catalogue_build,
        catalogue.catalogue_build_summary,
        catalogue.catalogue_lineage,
        answers.built_catalogue_search,
        inventory.inventory_parse,
        inventory.inventory_etl,
        inventory.inventory_load_report,
        inventory.inventory_upsert,
        enrichment.compound_lookup,
        enrichment.compound_enrich,
        enrichment.inventory_enrich_resume,
        enrichment.enrich_next_batch,
        enrichment.enrich_resume,
        enrichment.enrich_run_stats,
        suppliers.supplier_file_detect,
        suppliers.supplier_header_map,
        suppliers.supplier_csv_parse,
        suppliers.supplier_sheet_parse,
        suppliers.supplier_page_parse,
        suppliers.supplier_folder_ingest,
        suppliers.supplier_file_report,
        harmonization.name_normalize,
        harmonization.cas_normalize,
        harmonization.cas_split_validate,
        harmonization.harmonize_names,
        harmonization.cas_backfill,
        harmonization.merge_conflicts,
        deduplication.dedup_exact_merge,
        deduplication.dedup_fuzzy,
        deduplication.dedup_hybrid,
        deduplication.similar_name_pairs,
        deduplication.name_clusters,
        deduplication.entity_clusters,
        deduplication.listing_link,
        deduplication.listing_fuzzy_link,
        pricing.price_parse,
        pricing.price_normalize,
        pricing.price_conversion_report,
        pricing.best_offers,
        pricing.price_spread,
        pricing.price_outliers,
        pricing.supplier_price_index,
        pricing.price_quantiles_approx,
        pricing.category_supply_summary,
        exports.catalogue_export,
        exports.export_summary,
        star.star_import,
        star.ingredient_roles_view,
        star.roles_insert_ignore,
        star.descriptor_store,
        star.star_suppliers,
        star.star_synonyms,
        star.star_regulatory,
        star.star_availability,
        star.star_pricing,
        star.star_build,
        quality.integrity_report,
        quality.constraint_violations,
        quality.inventory_quality_gate,
        quality.source_error_breaker,
        quality.distinct_counts_approx,
        taxonomy.category_classify,
        taxonomy.matter_classify,
        taxonomy.taxonomy_enrich,
        taxonomy.component_explode,
        taxonomy.component_usage,
        taxonomy.taxonomy_slices,
        search.ingredient_search,
        search.search_result_counts,
        search.facet_lists,
        chemistry.formula_weight,
        chemistry.descriptor_attach,
        chemistry.descriptor_coverage,
        chemistry.role_descriptor_profile,
        chemistry.smiles_validate,
        chemistry.structure_properties,
        chemistry.circular_fingerprints,
        chemistry.structure_table,
        similarity.fingerprint_index,
        similarity.aromatic_fingerprints,
        similarity.text_fingerprints,
        similarity.similar_ingredients,
        similarity.structure_search,
        similarity.computed_structure_search,
        similarity.similar_name_search,
        similarity.similar_structure_pairs,
        similarity.similar_structure_pairs_approx,
        similarity.structure_families,
        similarity.structure_representatives,
        similarity.all_neighbours_approx,
        similarity.cheaper_substitutes,
        prediction.category_predict,
        prediction.logp_predict,
        prediction.name_match_learned,
        feeds.stream_drop_folder,
        feeds.stream_enrich,
        feeds.stream_current_offers,
        feeds.stream_catalogue_merge,
        monitors.stream_source_errors,
        monitors.stream_lookup_health,
    )
}
