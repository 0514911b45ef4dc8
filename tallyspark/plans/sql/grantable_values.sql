-- reads: prepared
-- Grantable values per scoped role.
SELECT DISTINCT 'RGM' AS role, rgm AS grant_value FROM prepared
UNION SELECT DISTINCT 'DSM', dsm FROM prepared
UNION SELECT DISTINCT 'ASM', asm FROM prepared
UNION SELECT DISTINCT 'SO', so FROM prepared
