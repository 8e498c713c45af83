-- Flags from the first element whose automation type matches exactly.
WITH cur AS (
  SELECT * FROM campaign_settings
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY load_date DESC, source_suffix) = 1
), els AS (
  SELECT campaign_id,
         CASE WHEN json_valid(campaign_asset_automation_settings)
                   AND json_type(campaign_asset_automation_settings) = 'ARRAY'
              THEN CAST(json_extract(campaign_asset_automation_settings, '$[*]') AS JSON[])
              ELSE []::JSON[] END AS items
  FROM cur
)
SELECT campaign_id,
       coalesce((list_filter(items, lambda x: json_extract_string(x, '$.assetAutomationType') = 'FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION')[1]
                 ->> 'assetAutomationStatus') = 'OPTED_IN',
                len(list_filter(items, lambda x: json_extract_string(x, '$.assetAutomationType') = 'FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION')) = 0)
         AS url_expansion_enabled,
       coalesce((list_filter(items, lambda x: json_extract_string(x, '$.assetAutomationType') = 'TEXT_ASSET_AUTOMATION')[1]
                 ->> 'assetAutomationStatus') = 'OPTED_IN', false)
         AS text_customization_enabled
FROM els
