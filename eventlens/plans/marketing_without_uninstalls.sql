-- Marketing rows except uninstalls, unchanged.
SELECT * FROM app_marketing WHERE behavior <> 'UNINSTALL'
