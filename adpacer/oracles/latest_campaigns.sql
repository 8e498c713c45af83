-- Current campaigns with ids read from their resource paths and settings flags.
WITH cur AS (
  SELECT * FROM campaigns
  QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_id ORDER BY load_date DESC, source_suffix) = 1
), settings AS (
  SELECT campaign_id, campaign_ai_max_setting_enable_ai_max AS flag,
         CASE WHEN json_valid(campaign_asset_automation_settings)
                   AND json_type(campaign_asset_automation_settings) = 'ARRAY'
              THEN CAST(json_extract(campaign_asset_automation_settings, '$[*]') AS VARCHAR[])
              ELSE []::VARCHAR[] END AS items
  FROM campaign_settings
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY load_date DESC, source_suffix) = 1
), flags AS (
  SELECT campaign_id,
         CASE lower(flag) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_ai_max,
         coalesce(contains(list_filter(items, lambda x: contains(x, 'FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION'))[1], 'OPTED_IN'), true) AS url,
         coalesce(contains(list_filter(items, lambda x: contains(x, 'TEXT_ASSET_AUTOMATION'))[1], 'OPTED_IN'), false) AS txt
  FROM settings
)
SELECT c.customer_id, c.campaign_id, c.campaign_name,
       c.campaign_advertising_channel_type AS channel_type,
       c.campaign_advertising_channel_sub_type AS channel_sub_type,
       c.campaign_bidding_strategy_type AS bidding_strategy_type,
       CASE WHEN regexp_full_match(split_part(c.campaign_campaign_budget, '/', 4), '[0-9]+')
            THEN TRY_CAST(split_part(c.campaign_campaign_budget, '/', 4) AS BIGINT) END AS budget_id,
       CASE WHEN regexp_full_match(split_part(c.campaign_bidding_strategy, '/', 4), '[0-9]+')
            THEN TRY_CAST(split_part(c.campaign_bidding_strategy, '/', 4) AS BIGINT) END AS strategy_id,
       c.campaign_bidding_strategy AS portfolio_resource_name,
       coalesce(f.is_ai_max, false) AS is_ai_max,
       coalesce(f.url, false) AS url_expansion_enabled,
       coalesce(f.txt, false) AS text_customization_enabled
FROM cur c LEFT JOIN flags f USING (campaign_id)
