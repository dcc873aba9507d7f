-- Assets whose id, owner or source contains 'pay' in any case.
SELECT asset_id, layer, owner, source FROM assets
WHERE contains(lower(asset_id || ' ' || coalesce(owner, '') || ' ' || source), 'pay')
