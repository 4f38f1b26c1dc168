SELECT DISTINCT userid FROM erasure_requests WHERE userid <> ''
