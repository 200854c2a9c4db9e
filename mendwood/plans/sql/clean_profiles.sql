SELECT * EXCLUDE (reading, is_labelled, is_scorable) FROM {{converted_profiles}}
WHERE reading = 'swapped' AND is_labelled AND is_scorable
