-- US GAAP tags with "revenue" in their name that are not mapped to revenue.
SELECT raw_tag, taxonomy FROM company_facts
WHERE taxonomy = 'us-gaap' AND contains(lower(raw_tag), 'revenue')
EXCEPT
SELECT raw_tag, taxonomy FROM concept_map WHERE standard_concept = 'revenue'
