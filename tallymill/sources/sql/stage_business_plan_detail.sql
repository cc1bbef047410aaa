SELECT * EXCLUDE (id, "index", business_plan_details_ref_id, "year", plan_memo, _deleted, _synced),
    id AS business_plan_detail_id,
    "index" AS business_plan_detail_index,
    business_plan_details_ref_id AS business_plan_reference_id,
    try_cast("year" AS INTEGER) AS plan_year,
    plan_memo AS business_plan_memo,
    _synced AS synced_at
FROM business_plan_detail
WHERE _deleted IS NOT TRUE
