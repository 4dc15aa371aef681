-- The ways of the road classes that cars may use.
SELECT * FROM osm_ways
WHERE regexp_full_match(tags['highway'], '(motorway|trunk|primary|secondary|tertiary)(_link)?|residential|unclassified')
