-- Current flags per campaign; array elements are searched as JSON text.
WITH cur AS (
  SELECT * FROM campaign_settings
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY load_date DESC, source_suffix) = 1
), els AS (
  SELECT campaign_id, load_date, campaign_ai_max_setting_enable_ai_max AS flag,
         CASE WHEN json_valid(campaign_asset_automation_settings)
                   AND json_type(campaign_asset_automation_settings) = 'ARRAY'
              THEN CAST(json_extract(campaign_asset_automation_settings, '$[*]') AS VARCHAR[])
              ELSE []::VARCHAR[] END AS items
  FROM cur
)
SELECT campaign_id,
       CASE lower(flag) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_ai_max,
       coalesce(contains(list_filter(items, lambda x: contains(x, 'FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION'))[1], 'OPTED_IN'), true)
         AS url_expansion_enabled,
       coalesce(contains(list_filter(items, lambda x: contains(x, 'TEXT_ASSET_AUTOMATION'))[1], 'OPTED_IN'), false)
         AS text_customization_enabled,
       load_date
FROM els
