-- The facts from their year's prescribed release, each once.
SELECT DISTINCT * FROM prescribed_facts
